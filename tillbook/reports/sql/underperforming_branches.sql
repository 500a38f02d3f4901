SELECT branch, city, total_revenue, network_avg_revenue, revenue_gap_vs_avg
FROM ({{branches_below_average}})
ORDER BY 5, 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 15
