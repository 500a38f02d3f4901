WITH yearly AS (
    SELECT category, year(sale_date)::INTEGER AS sales_year,
           sum(revenue) AS revenue, sum(quantity) AS units
    FROM ({{ledger_sales}})
    GROUP BY ALL
    HAVING sum(quantity) > 0
)
SELECT later.category, later.sales_year,
       earlier.revenue / earlier.units AS previous_avg_price,
       later.revenue / later.units AS avg_price,
       (later.revenue - earlier.revenue)::DOUBLE AS revenue_change,
       (later.units - earlier.units) * earlier.revenue / earlier.units AS volume_effect,
       (later.revenue * earlier.units - earlier.revenue * later.units) / earlier.units
           AS price_effect
FROM yearly later
JOIN yearly earlier ON earlier.category IS NOT DISTINCT FROM later.category
                   AND earlier.sales_year = later.sales_year - 1
