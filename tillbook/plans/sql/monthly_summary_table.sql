SELECT branch, city, category, sales_month,
       count(*) AS transaction_count, count(rating) AS rated_count,
       sum(quantity)::DOUBLE AS total_units, sum(unit_price)::DOUBLE AS unit_price_sum,
       sum(rating)::DOUBLE AS rating_sum,
       sum(revenue)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit
FROM ({{ledger_sales}})
GROUP BY ALL
