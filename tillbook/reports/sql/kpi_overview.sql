SELECT round(sum(revenue), 2)::DOUBLE AS total_revenue,
       round(sum(profit), 2)::DOUBLE AS total_profit,
       round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating,
       count(DISTINCT branch) AS branch_count
FROM ({{ledger_sales}})
