-- The cleaned export takes the ledger's place in every report.
WITH sales_ledger AS MATERIALIZED (SELECT * EXCLUDE (total_revenue, profit) FROM ({{clean_sales}}))
SELECT * EXCLUDE (last_label), (SELECT count(*) FROM sales_ledger) AS rows_loaded
FROM ({{control_sheet}})
