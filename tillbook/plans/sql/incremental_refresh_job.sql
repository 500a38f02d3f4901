-- Each run's table takes the ledger's place in every report. Corrections outlive the reload.
WITH exported AS MATERIALIZED (
    SELECT * EXCLUDE (total_revenue, profit) FROM ({{clean_sales}}) WHERE sale_date IS NOT NULL
),
reloaded AS MATERIALIZED (
    SELECT *
    FROM sales_ledger AS loaded
    ANTI JOIN exported
        ON date_trunc('month', loaded.sale_date) = date_trunc('month', exported.sale_date)
    UNION ALL BY NAME
    SELECT * FROM exported
),
first_table AS MATERIALIZED (SELECT * EXCLUDE (correction_id) FROM ({{corrected_ledger}})),
second_table AS MATERIALIZED (
    WITH sales_ledger AS (FROM reloaded)
    SELECT * EXCLUDE (correction_id) FROM ({{corrected_ledger}})
)
SELECT 1 AS run_no, * EXCLUDE (report_group, last_label),
       (SELECT count(*) FROM first_table) AS table_rows
FROM (WITH sales_ledger AS (FROM first_table) FROM ({{control_sheet}}))
UNION ALL
SELECT 2, * EXCLUDE (report_group, last_label), (SELECT count(*) FROM second_table)
FROM (WITH sales_ledger AS (FROM second_table) FROM ({{control_sheet}}))
