-- Every line of the fourteen exported reports: its place, its label and its figures.
SELECT 'top_selling_products' AS report, 'core' AS report_group, row_number() OVER () AS position,
       category AS label, [total_units_sold, transaction_count, total_revenue] AS figures
FROM ({{top_selling_products}})
UNION ALL
SELECT 'highest_revenue_categories', 'core', row_number() OVER (),
       category, [total_revenue, avg_unit_price, revenue_rank]
FROM ({{highest_revenue_categories}})
UNION ALL
SELECT 'branch_performance', 'core', row_number() OVER (), branch,
       [transaction_count, total_revenue, total_profit, avg_basket_value, avg_customer_rating]
FROM ({{branch_performance}})
UNION ALL
SELECT 'high_revenue_cities', 'core', row_number() OVER (),
       city, [branch_count, total_revenue, revenue_per_branch]
FROM ({{high_revenue_cities}})
UNION ALL
SELECT 'monthly_revenue_trend', 'core', row_number() OVER (),
       sales_month, [total_revenue, transaction_count, avg_transaction_value]
FROM ({{monthly_revenue_trend}})
UNION ALL
SELECT 'category_profitability', 'core', row_number() OVER (),
       category, [total_revenue, total_profit, profit_margin_pct]
FROM ({{category_profitability}})
UNION ALL
SELECT 'payment_method_trends', 'core', row_number() OVER (),
       payment_method, [transaction_count, pct_of_all_transactions, avg_transaction_value]
FROM ({{payment_method_trends}})
UNION ALL
SELECT 'day_of_week_pattern', 'core', row_number() OVER (),
       day_of_week, [transaction_count, total_revenue, avg_transaction_value]
FROM ({{day_of_week_pattern}})
UNION ALL
SELECT 'branch_rank_within_city', 'core', row_number() OVER (),
       city, [total_profit, profit_rank_in_city]
FROM ({{branch_rank_within_city}})
UNION ALL
SELECT 'underperforming_branches', 'core', row_number() OVER (),
       branch, [total_revenue, network_avg_revenue, revenue_gap_vs_avg]
FROM ({{underperforming_branches}})
UNION ALL
SELECT 'time_of_day_pattern', 'customer', row_number() OVER (),
       time_of_day, [transaction_count, avg_transaction_value, avg_rating]
FROM ({{time_of_day_pattern}})
UNION ALL
SELECT 'rating_vs_spend', 'customer', row_number() OVER (),
       rating_tier, [transaction_count, avg_transaction_value, avg_items_per_basket]
FROM ({{rating_vs_spend}})
UNION ALL
SELECT 'category_by_payment_method', 'customer', row_number() OVER (),
       payment_method, [transaction_count, total_revenue]
FROM ({{category_by_payment_method}})
UNION ALL
SELECT 'lowest_rated_branches', 'customer', row_number() OVER (),
       branch, [transaction_count, avg_rating]
FROM ({{lowest_rated_branches}})
