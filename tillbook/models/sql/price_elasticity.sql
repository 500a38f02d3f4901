SELECT category, count(*) AS row_count,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT category, ln(unit_price) AS x, ln(quantity) AS y
    FROM sales_ledger
    WHERE unit_price > 0 AND quantity > 0
)
GROUP BY category
HAVING count(*) >= 30
