SELECT branch, first_day, first_day + 6 AS last_day, count(*) AS rated_count,
       sum(rating) / count(*) AS avg_rating
FROM (
    SELECT branch, rating, sale_date - unnest(range(7))::INTEGER AS first_day
    FROM ({{stream_clean_and_load}})
    WHERE branch IS NOT NULL AND sale_date IS NOT NULL AND rating IS NOT NULL
)
GROUP BY branch, first_day
HAVING count(*) >= 30 AND sum(rating) < 6 * count(*)
