WITH valued AS (
    SELECT *, quantity * (sum(revenue) OVER market / sum(quantity) OVER market) AS at_network_price
    FROM ({{ledger_sales}})
    WHERE sale_date IS NOT NULL AND unit_price > 0 AND quantity > 0
    WINDOW market AS (PARTITION BY category, sales_month)
)
SELECT branch, city,
       sum(revenue)::DOUBLE AS total_revenue,
       sum(at_network_price) AS revenue_at_network_prices,
       sum(revenue) / sum(at_network_price) AS price_index
FROM valued
GROUP BY ALL
