WITH monthly AS (
    SELECT category, date_trunc('month', sale_date) AS first_day, sum(revenue) AS revenue
    FROM ({{ledger_sales}})
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
bases AS (FROM monthly WHERE revenue > 0)
SELECT m.category, strftime(m.first_day, '%Y-%m') AS sales_month,
       m.revenue::DOUBLE AS total_revenue,
       100 * ((m.revenue - by_month.revenue) / by_month.revenue) AS month_growth_pct,
       100 * ((m.revenue - by_year.revenue) / by_year.revenue) AS year_growth_pct,
       (sum(m.revenue) OVER (PARTITION BY m.category, year(m.first_day) ORDER BY m.first_day))
           ::DOUBLE AS year_to_date_revenue
FROM monthly m
LEFT JOIN bases by_month ON by_month.category IS NOT DISTINCT FROM m.category
                        AND by_month.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN bases by_year ON by_year.category IS NOT DISTINCT FROM m.category
                       AND by_year.first_day = m.first_day - INTERVAL 1 YEAR
