WITH entries AS (
    SELECT branch, city, category, year(sale_date) AS sales_year, 0 AS earlier, revenue AS later
    FROM ({{ledger_sales}})
    UNION ALL
    SELECT branch, city, category, year(sale_date) + 1, revenue, 0 FROM ({{ledger_sales}})
),
categories AS (
    SELECT branch, city, category, sales_year, sum(earlier) AS earlier, sum(later) AS later
    FROM entries
    WHERE sales_year <= (SELECT year(max(sale_date)) FROM sales_ledger)
    GROUP BY ALL
)
SELECT branch, city, sales_year::INTEGER AS sales_year,
       sum(earlier)::DOUBLE AS previous_revenue,
       sum(later)::DOUBLE AS total_revenue,
       100 * (sum(earlier - later) / sum(earlier)) AS decline_pct,
       first(category ORDER BY earlier - later DESC, category NULLS FIRST) AS worst_category,
       max(earlier - later)::DOUBLE AS worst_category_loss
FROM categories
GROUP BY 1, 2, 3
HAVING sum(earlier) > 0 AND sum(later) < sum(earlier)
