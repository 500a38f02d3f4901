SELECT strftime(sale_date, '%Y-%m') AS sales_month, count(*) AS row_count,
       count(DISTINCT branch) AS branch_count, sum(quantity)::DOUBLE AS total_units,
       sum(total_revenue)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit
FROM ({{clean_sales}})
GROUP BY ALL
