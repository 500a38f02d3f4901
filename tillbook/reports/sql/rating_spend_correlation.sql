WITH ranked AS (
    SELECT category, rating, revenue,
           rank() OVER (PARTITION BY category ORDER BY rating)
               + (count(*) OVER (PARTITION BY category, rating) - 1) / 2 AS rating_rank,
           rank() OVER (PARTITION BY category ORDER BY revenue)
               + (count(*) OVER (PARTITION BY category, revenue) - 1) / 2 AS revenue_rank
    FROM ({{ledger_sales}})
    WHERE rating IS NOT NULL
)
SELECT category, count(*) AS rated_count,
       CASE WHEN min(rating) < max(rating) AND min(revenue) < max(revenue)
            THEN corr(rating, revenue) END AS pearson_r,
       CASE WHEN pearson_r IS NOT NULL THEN corr(rating_rank, revenue_rank) END AS spearman_r
FROM ranked
GROUP BY category
HAVING count(*) >= 30
