WITH refreshed AS MATERIALIZED ({{full_refresh_job}})
SELECT report AS stage,
       if(report IN ('top_selling_products', 'highest_revenue_categories', 'branch_performance'),
          1, 2) AS finished_in_run,
       row_count
FROM refreshed
UNION ALL
SELECT 'load', 1, max(rows_loaded) FROM refreshed
