-- Every day from a branch's first sale to its last is spelt out, with 0 where nothing sold.
-- 1.6448... standard deviations cover 95% of a normal distribution.
WITH sold AS (
    SELECT branch, city, category, sale_date, sum(quantity) AS units,
           min(sale_date) OVER outlet AS opened, max(sale_date) OVER outlet AS closed
    FROM sales_ledger
    WHERE sale_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
    WINDOW outlet AS (PARTITION BY branch, city)
),
series AS (
    SELECT branch, city, category, closed - opened + 1 AS days_observed,
           list_resize(list(units::DOUBLE), closed - opened + 1, 0) AS days
    FROM sold
    GROUP BY branch, city, category, opened, closed
)
SELECT branch, city, category, days_observed,
       list_avg(days) AS daily_units,
       list_stddev_pop(days) AS daily_deviation,
       1.6448536269514722::DOUBLE * sqrt(7) * daily_deviation AS safety_stock,
       7 * greatest(daily_units, 0) + safety_stock AS reorder_point
FROM series
