-- Means are taken in whole hundredths of a cent, where a half is exact even as a double.
SELECT branch, city,
       count(*) AS transaction_count,
       round(sum(revenue), 2)::DOUBLE AS total_revenue,
       round(sum(profit), 2)::DOUBLE AS total_profit,
       round(sum(revenue) * 10000 / (100 * count(*))) / 100 AS avg_basket_value,
       round(sum(rating) * 100 / count(rating)) / 100 AS avg_customer_rating
FROM ({{ledger_sales}})
GROUP BY ALL
ORDER BY 4 DESC, 1 NULLS FIRST, 2 NULLS FIRST
