WITH sales AS ({{ledger_sales}}),
days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day
    FROM sales
),
memberships AS (
    SELECT 'branch' AS dimension, branch AS label, city, 1 AS facts, revenue, profit FROM sales
    UNION ALL SELECT 'category', category, NULL, 1, revenue, profit FROM sales
    UNION ALL SELECT 'payment_method', payment_method, NULL, 1, revenue, profit FROM sales
    UNION ALL SELECT 'calendar', sale_date::VARCHAR, NULL, 1, revenue, profit FROM sales
    UNION ALL SELECT 'calendar', day::VARCHAR, NULL, 0, NULL, NULL FROM days
)
SELECT dimension, label, city, sum(facts)::BIGINT AS transaction_count,
       sum(revenue)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit
FROM memberships
GROUP BY ALL
