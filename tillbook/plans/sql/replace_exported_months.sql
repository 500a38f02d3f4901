WITH loaded AS (
    SELECT sales_month, count(*) AS n, sum(revenue) AS revenue FROM ({{ledger_sales}}) GROUP BY ALL
),
exported AS (
    SELECT strftime(sale_date, '%Y-%m') AS sales_month, count(*) AS n, sum(total_revenue) AS revenue
    FROM ({{clean_sales}})
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT sales_month, exported.n IS NOT NULL AS refreshed, coalesce(loaded.n, 0) AS rows_before,
       coalesce(exported.n, loaded.n) AS row_count,
       coalesce(exported.revenue, loaded.revenue)::DOUBLE AS total_revenue
FROM loaded FULL JOIN exported USING (sales_month)
