-- The usable messages take the ledger's place in the batch report.
WITH sales_ledger AS (SELECT * EXCLUDE (total_revenue, profit) FROM ({{stream_clean_and_load}}))
SELECT * FROM ({{branch_performance}})
