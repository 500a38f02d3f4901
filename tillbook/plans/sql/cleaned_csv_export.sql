SELECT category, count(*) AS row_count, count(DISTINCT city) AS city_count,
       count(rating) AS rated_count, min(sale_date) AS first_date, max(sale_date) AS last_date,
       sum(total_revenue)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit
FROM ({{clean_sales}})
GROUP BY ALL
