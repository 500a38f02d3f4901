-- For each exported report, its length, its first and last label and the sum of all its numbers.
WITH reports AS (
    SELECT unnest(['top_selling_products', 'highest_revenue_categories', 'branch_performance',
                   'high_revenue_cities', 'monthly_revenue_trend', 'category_profitability',
                   'payment_method_trends', 'day_of_week_pattern', 'branch_rank_within_city',
                   'underperforming_branches']) AS report,
           'core' AS report_group
    UNION ALL
    SELECT unnest(['time_of_day_pattern', 'rating_vs_spend', 'category_by_payment_method',
                   'lowest_rated_branches']),
           'customer'
)
SELECT report, report_group, count(position) AS row_count,
       first(label ORDER BY position) AS first_label,
       last(label ORDER BY position) AS last_label,
       coalesce(sum(list_sum(figures::DECIMAL(30, 2)[])), 0)::DOUBLE AS control_total
FROM reports LEFT JOIN ({{report_lines}}) USING (report, report_group)
GROUP BY ALL
