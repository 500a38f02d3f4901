WITH monthly AS (
    SELECT branch, city, date_trunc('month', sale_date) AS first_day, sum(revenue) AS revenue
    FROM ({{ledger_sales}})
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
weak AS (
    SELECT *, (sum(revenue) OVER peers - revenue * count(*) OVER peers) / count(*) OVER peers
                  AS shortfall
    FROM monthly
    WINDOW peers AS (PARTITION BY first_day)
    QUALIFY shortfall > 0
),
starts AS (
    SELECT *, lag(first_day) OVER (PARTITION BY branch, city ORDER BY first_day)
                  IS DISTINCT FROM first_day - INTERVAL 1 MONTH AS is_start
    FROM weak
),
streaks AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY branch, city ORDER BY first_day) AS streak
    FROM starts
)
SELECT branch, city,
       strftime(min(first_day), '%Y-%m') AS first_month,
       strftime(max(first_day), '%Y-%m') AS last_month,
       count(*) AS month_count,
       sum(shortfall ORDER BY first_day) AS total_shortfall
FROM streaks
GROUP BY branch, city, streak
HAVING count(*) >= 3
