WITH sold AS (
    SELECT branch, city, category, year(sale_date) * 12 + month(sale_date) AS month_no,
           sum(quantity) AS units, sum(revenue) AS revenue
    FROM ({{ledger_sales}})
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
spanned AS (
    SELECT *, max(month_no) OVER outlet - min(month_no) OVER outlet + 1 AS span
    FROM sold
    WINDOW outlet AS (PARTITION BY branch, city)
),
series AS (
    SELECT branch, city, category, sum(revenue) AS total, greatest(sum(revenue), 0) AS earned,
           list_resize(list(units), span, 0) AS months
    FROM spanned
    GROUP BY branch, city, category, span
),
measured AS (
    SELECT *,
           coalesce(sum(earned) OVER (PARTITION BY branch, city
                                      ORDER BY total DESC, category NULLS FIRST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead,
           sum(earned) OVER (PARTITION BY branch, city) AS overall,
           if(list_sum(months) > 0, list_stddev_pop(months) / list_avg(months), NULL) AS variation
    FROM series
)
SELECT branch, city, category, total::DOUBLE AS total_revenue,
       CASE WHEN 5 * ahead < 4 * overall THEN 'A'
            WHEN 20 * ahead < 19 * overall THEN 'B'
            ELSE 'C' END AS revenue_class,
       variation,
       CASE WHEN round(variation, 9) <= 0.5 THEN 'X'
            WHEN round(variation, 9) <= 1 THEN 'Y'
            ELSE 'Z' END AS demand_class
FROM measured
