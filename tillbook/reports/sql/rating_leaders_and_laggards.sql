WITH yearly AS (
    SELECT year(sale_date)::INTEGER AS sales_year, branch, city,
           count(*) AS rated_count,
           sum(rating)::DOUBLE / count(*) AS avg_rating,
           sum(rating) * 10 / count(*) AS score,
           (sum(sum(rating)) OVER same_year)::DOUBLE / sum(count(*)) OVER same_year
               AS network_avg_rating
    FROM sales_ledger
    WHERE rating IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY 1, 2, 3
    WINDOW same_year AS (PARTITION BY year(sale_date)::INTEGER)
),
sides AS (SELECT *, unnest(['leader', 'laggard']) AS side FROM yearly WHERE rated_count >= 30)
SELECT sales_year, side,
       row_number() OVER (
           PARTITION BY sales_year, side
           ORDER BY if(side = 'leader', -score, score), branch NULLS FIRST, city NULLS FIRST
       ) AS position,
       branch, city, rated_count, avg_rating, network_avg_rating
FROM sides
QUALIFY position <= 10
