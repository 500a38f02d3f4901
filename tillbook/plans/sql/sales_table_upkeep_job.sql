WITH sales AS (
    SELECT sale_date, branch, quantity, revenue FROM ({{ledger_sales}})
    UNION ALL
    SELECT sale_date, branch, quantity, total_revenue FROM ({{stream_clean_and_load}})
)
SELECT sale_date, count(*) AS rows_before, count(*) AS row_count,
       count(DISTINCT branch) AS branch_count,
       sum(quantity)::DOUBLE AS total_units, sum(revenue)::DOUBLE AS total_revenue
FROM sales
GROUP BY ALL
