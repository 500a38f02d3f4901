WITH headlines (report, figure_place, shown) AS (
    VALUES ('top_selling_products', 1, 3), ('branch_performance', 2, 5),
           ('high_revenue_cities', 2, 5), ('underperforming_branches', 3, 5),
           ('category_profitability', 3, NULL), ('time_of_day_pattern', 1, NULL),
           ('rating_vs_spend', 2, NULL), ('lowest_rated_branches', 2, NULL)
)
SELECT report, position, label, figures[figure_place] AS figure,
       count(*) OVER (PARTITION BY report) AS report_rows
FROM ({{report_lines}}) JOIN headlines USING (report)
QUALIFY shown IS NULL OR position <= shown
