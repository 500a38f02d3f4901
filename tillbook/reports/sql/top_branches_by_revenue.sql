SELECT row_number() OVER () AS position, branch, city, total_revenue
FROM ({{branch_performance}})
LIMIT 15
