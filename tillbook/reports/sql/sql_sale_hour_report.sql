SELECT dayname(sale_date) AS day_of_week, sale_hour, count(*) AS transaction_count,
       sum(revenue)::DOUBLE AS total_revenue
FROM ({{ledger_sales}})
GROUP BY ALL
