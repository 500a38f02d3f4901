WITH stored AS (
    SELECT sale_date, revenue, false AS appended FROM ({{ledger_sales}})
    UNION ALL
    SELECT sale_date, total_revenue, true
    FROM ({{clean_sales}}) ANTI JOIN sales_ledger USING (invoice_id)
    WHERE invoice_id IS NOT NULL
)
SELECT strftime(sale_date, '%Y-%m') AS sales_month, count(*) AS row_count,
       count(*) FILTER (appended) AS appended_rows, sum(revenue)::DOUBLE AS total_revenue
FROM stored
GROUP BY ALL
