SELECT city,
       count(DISTINCT branch) AS branch_count,
       round(sum(revenue), 2)::DOUBLE AS total_revenue,
       round(sum(revenue) * 10000 / (100 * nullif(branch_count, 0))) / 100 AS revenue_per_branch
FROM ({{ledger_sales}})
GROUP BY city
ORDER BY 3 DESC, 1 NULLS FIRST
LIMIT 15
