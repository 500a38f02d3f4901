WITH days AS (
    SELECT branch, city, sale_date, sum(revenue) AS revenue
    FROM ({{ledger_sales}})
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT today.branch, today.city, today.sale_date,
       today.revenue::DOUBLE AS day_revenue,
       (sum(past.revenue) FILTER (past.sale_date > today.sale_date - 7))::DOUBLE AS revenue_7d,
       sum(past.revenue)::DOUBLE AS revenue_28d,
       count(*) AS trading_days_28d
FROM days today
JOIN days past
  ON past.branch IS NOT DISTINCT FROM today.branch
 AND past.city IS NOT DISTINCT FROM today.city
 AND past.sale_date BETWEEN today.sale_date - 27 AND today.sale_date
GROUP BY 1, 2, 3, 4
