SELECT branch, city, category,
       rank() OVER (PARTITION BY branch, city ORDER BY sum(quantity) DESC) AS units_rank,
       sum(quantity)::DOUBLE AS total_units_sold,
       sum(revenue)::DOUBLE AS total_revenue
FROM ({{ledger_sales}})
GROUP BY 1, 2, 3
QUALIFY units_rank <= 3
