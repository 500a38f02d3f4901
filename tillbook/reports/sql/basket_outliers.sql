WITH quartiles AS (
    SELECT category AS grouped_by,
           list(revenue ORDER BY revenue)[(count(*) + 3) // 4] AS low,
           list(revenue ORDER BY revenue)[(3 * count(*) + 3) // 4] AS high
    FROM ({{ledger_sales}})
    GROUP BY category
)
SELECT invoice_id, branch, category, sale_date, revenue::DOUBLE AS total_revenue,
       low::DOUBLE AS lower_quartile, high::DOUBLE AS upper_quartile,
       if(revenue > high, 'high', 'low') AS side
FROM ({{ledger_sales}}) JOIN quartiles ON category IS NOT DISTINCT FROM grouped_by
WHERE revenue NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
