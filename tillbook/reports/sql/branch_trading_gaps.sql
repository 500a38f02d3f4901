WITH days AS (
    SELECT DISTINCT branch, sale_date
    FROM sales_ledger
    WHERE branch IS NOT NULL AND sale_date IS NOT NULL
),
followed AS (
    SELECT *, lead(sale_date) OVER (PARTITION BY branch ORDER BY sale_date) AS next_sale,
           max(sale_date) OVER () AS latest
    FROM days
)
SELECT branch, sale_date + 1 AS gap_start, coalesce(next_sale - 1, latest) AS gap_end,
       gap_end - sale_date AS gap_days, next_sale IS NULL AS still_silent
FROM followed
WHERE gap_days >= 14
