SELECT payment_method,
       count(*) AS transaction_count,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct_of_all_transactions,
       round(sum(revenue) * 10000 / (100 * count(*))) / 100 AS avg_transaction_value
FROM ({{ledger_sales}})
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS FIRST
