SELECT strftime(sale_date, '%A') AS day_of_week,
       count(*) AS transaction_count,
       round(sum(revenue), 2)::DOUBLE AS total_revenue,
       round(sum(revenue) * 10000 / (100 * count(*))) / 100 AS avg_transaction_value
FROM ({{ledger_sales}})
GROUP BY 1
ORDER BY min(dayofweek(sale_date)) NULLS FIRST
