WITH sides AS (
    SELECT sales_month, invoice_id, revenue AS loaded, NULL AS exported FROM ({{ledger_sales}})
    UNION ALL
    SELECT strftime(sale_date, '%Y-%m'), invoice_id, NULL, total_revenue FROM ({{clean_sales}})
),
comparable AS (
    FROM sides
    WHERE sales_month IS NOT NULL AND invoice_id IS NOT NULL
    WINDOW same_month AS (PARTITION BY sales_month)
    QUALIFY count(loaded) OVER same_month > 0 AND count(exported) OVER same_month > 0
)
SELECT sales_month, invoice_id,
       CASE WHEN count(exported) = 0 THEN 'only_ledger'
            WHEN count(loaded) = 0 THEN 'only_export'
            ELSE 'changed' END AS status,
       count(loaded) AS ledger_rows, count(exported) AS export_rows,
       sum(loaded)::DOUBLE AS ledger_revenue, sum(exported)::DOUBLE AS export_revenue
FROM comparable
GROUP BY 1, 2
HAVING count(loaded) <> count(exported) OR sum(loaded) <> sum(exported)
