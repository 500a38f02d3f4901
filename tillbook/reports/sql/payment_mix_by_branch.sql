SELECT branch, city, payment_method,
       count(*) AS transaction_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY branch, city) AS pct_of_branch,
       100 * sum(count(*)) OVER (PARTITION BY payment_method) / sum(count(*)) OVER ()
           AS pct_of_network,
       sum(revenue)::DOUBLE / count(*) AS avg_transaction_value
FROM ({{ledger_sales}})
GROUP BY 1, 2, 3
