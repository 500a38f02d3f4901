SELECT category,
       sum(quantity)::DOUBLE AS total_units_sold,
       count(*) AS transaction_count,
       round(sum(revenue), 2)::DOUBLE AS total_revenue
FROM ({{ledger_sales}})
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
