SELECT sales_month, payment_method, count(*) AS transaction_count,
       round(sum(revenue), 2)::DOUBLE AS total_revenue,
       round(sum(profit), 2)::DOUBLE AS total_profit
FROM ({{ledger_sales}})
GROUP BY ALL
