SELECT category,
       round(sum(revenue), 2)::DOUBLE AS total_revenue,
       round(sum(unit_price) * 100 / count(*)) / 100 AS avg_unit_price,
       rank() OVER (ORDER BY sum(revenue) DESC) AS revenue_rank
FROM ({{ledger_sales}})
GROUP BY category
ORDER BY 2 DESC, 1 NULLS FIRST
