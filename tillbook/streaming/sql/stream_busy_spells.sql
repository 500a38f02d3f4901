WITH paused AS (
    SELECT branch, sold_at, total_revenue,
           sold_at - lag(sold_at) OVER (PARTITION BY branch ORDER BY sold_at) AS pause
    FROM ({{till_messages}})
    WHERE outcome = 'kept' AND delay BETWEEN 0 AND 86400 AND branch IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY branch ORDER BY sold_at) AS spell
    FROM paused
)
SELECT branch, min(sold_at) AS first_sale_at, max(sold_at) AS last_sale_at,
       count(*) AS transaction_count, sum(total_revenue)::DOUBLE AS total_revenue
FROM numbered
GROUP BY branch, spell
HAVING count(*) >= 3
