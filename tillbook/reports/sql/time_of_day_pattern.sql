SELECT CASE WHEN sale_hour < 12 THEN '1. Morning (before 12pm)'
            WHEN sale_hour < 17 THEN '2. Afternoon (12-5pm)'
            ELSE '3. Evening (after 5pm)' END AS time_of_day,
       count(*) AS transaction_count,
       round(sum(revenue) * 10000 / (100 * count(*))) / 100 AS avg_transaction_value,
       round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating
FROM ({{ledger_sales}})
GROUP BY ALL
ORDER BY 1
