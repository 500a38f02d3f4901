WITH both_sides AS (
    SELECT *, false AS exported FROM ({{ledger_sales}})
    UNION ALL BY NAME
    (WITH sales_ledger AS (SELECT * EXCLUDE (total_revenue, profit) FROM ({{clean_sales}}))
     SELECT *, true AS exported FROM ({{ledger_sales}}))
),
described AS (
    SELECT exported,
           unnest(['category', 'payment_method', 'weekday', 'time_of_day', 'rating_tier'])
               AS dimension,
           unnest([category, payment_method, dayname(sale_date),
                   CASE WHEN sale_hour < 12 THEN '1. Morning (before 12pm)'
                        WHEN sale_hour < 17 THEN '2. Afternoon (12-5pm)'
                        ELSE '3. Evening (after 5pm)' END,
                   CASE WHEN rating < 6 THEN '1. Low (below 6)'
                        WHEN rating < 8 THEN '2. Medium (6-8)'
                        ELSE '3. High (8+)' END]) AS value
    FROM both_sides
),
shares AS (
    SELECT dimension, value,
           count_if(NOT exported) / greatest((SELECT count_if(NOT exported) FROM both_sides), 1)
               AS loaded,
           count_if(exported) / greatest((SELECT count_if(exported) FROM both_sides), 1) AS offered
    FROM described
    GROUP BY dimension, value
)
SELECT dimension,
       sum(abs(offered - loaded)) OVER alike / 2 AS shifted_share,
       count(*) FILTER (loaded = 0) OVER alike AS new_values,
       value AS most_moved_value, loaded AS ledger_share, offered AS export_share
FROM shares
WINDOW alike AS (PARTITION BY dimension)
QUALIFY row_number() OVER (alike ORDER BY round(abs(offered - loaded), 12) DESC, value NULLS FIRST) = 1
