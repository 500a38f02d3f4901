SELECT payment_method, category,
       count(*) AS transaction_count,
       round(sum(revenue), 2)::DOUBLE AS total_revenue
FROM ({{ledger_sales}})
GROUP BY ALL
ORDER BY 1 NULLS FIRST, 4 DESC, 2 NULLS FIRST
