SELECT grouping(city, category, sales_year)::INTEGER AS rolled_up, city, category, sales_year,
       count(*) AS transaction_count,
       count(DISTINCT branch) AS branch_count,
       sum(revenue)::DOUBLE AS total_revenue,
       sum(profit)::DOUBLE AS total_profit,
       sum(rating)::DOUBLE / count(rating) AS avg_rating
FROM (SELECT *, year(sale_date)::INTEGER AS sales_year FROM ({{ledger_sales}}))
GROUP BY CUBE (city, category, sales_year)
HAVING count(*) > 0
