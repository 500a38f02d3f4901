WITH loads AS (
    SELECT 1 AS load_no, category, payment_method, sale_date, revenue, profit
    FROM ({{ledger_sales}})
    UNION ALL
    SELECT 2, category, payment_method, sale_date, total_revenue, profit FROM ({{clean_sales}})
)
SELECT load_no, category, payment_method, count(*) AS row_count,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       sum(revenue)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit
FROM loads
GROUP BY ALL
