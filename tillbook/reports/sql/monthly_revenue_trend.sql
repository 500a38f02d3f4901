SELECT sales_month,
       round(sum(revenue), 2)::DOUBLE AS total_revenue,
       count(*) AS transaction_count,
       round(sum(revenue) * 10000 / (100 * count(*))) / 100 AS avg_transaction_value
FROM ({{ledger_sales}})
GROUP BY ALL
ORDER BY 1 NULLS FIRST
