WITH timed AS (
    SELECT branch, city, dayname(sale_date) AS day_of_week, sale_date, sale_hour,
           count(*) OVER (PARTITION BY branch, city, dayname(sale_date), sale_hour) AS in_hour
    FROM ({{ledger_sales}})
    WHERE sale_date IS NOT NULL AND sale_hour IS NOT NULL
)
SELECT branch, city, day_of_week,
       count(*) AS transaction_count,
       first(sale_hour ORDER BY in_hour DESC, sale_hour) AS peak_hour,
       max(in_hour) AS peak_count,
       count(DISTINCT sale_date) AS trading_days,
       peak_count / trading_days AS peak_per_day
FROM timed
GROUP BY 1, 2, 3
