WITH loaded AS (
    SELECT invoice_id, count(*) AS row_count, count(DISTINCT branch) AS branch_count,
           sum(revenue) AS revenue
    FROM ({{ledger_sales}})
    GROUP BY ALL
),
different AS (
    SELECT invoice_id, count(*) AS version_count, sum(revenue) AS revenue
    FROM (SELECT DISTINCT * FROM ({{ledger_sales}}))
    GROUP BY ALL
)
SELECT invoice_id, row_count, version_count, branch_count,
       CASE version_count WHEN 1 THEN 'copy' WHEN row_count THEN 'reused' ELSE 'mixed' END
           AS repeat_kind,
       (loaded.revenue - different.revenue)::DOUBLE AS excess_revenue
FROM loaded JOIN different USING (invoice_id)
WHERE row_count >= 2
