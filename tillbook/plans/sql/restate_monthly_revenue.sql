WITH states AS (
    SELECT sale_date, revenue AS published, NULL AS restated FROM ({{ledger_sales}})
    UNION ALL
    SELECT sale_date, NULL, unit_price::DECIMAL(20, 2) * quantity FROM ({{corrected_ledger}})
)
SELECT strftime(sale_date, '%Y-%m') AS sales_month,
       count(published) AS count_before, count(restated) AS count_after,
       coalesce(sum(published), 0)::DOUBLE AS revenue_before,
       coalesce(sum(restated), 0)::DOUBLE AS revenue_after,
       sum(coalesce(restated, -published))::DOUBLE AS revenue_change
FROM states
GROUP BY ALL
