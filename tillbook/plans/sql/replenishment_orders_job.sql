-- Stock belongs to the branch code, so its cities are taken together.
WITH by_code AS (SELECT * REPLACE ('' AS city) FROM sales_ledger),
points AS (WITH sales_ledger AS (FROM by_code) FROM ({{reorder_points}})),
trading AS (
    SELECT branch FROM sales_ledger WHERE sale_date > (SELECT max(sale_date) - 90 FROM sales_ledger)
),
latest AS (
    SELECT *, CASE WHEN case_units > 0 THEN case_units ELSE 1 END AS per_case
    FROM stock_counts
    WHERE on_hand IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY branch, category ORDER BY counted_on DESC, count_id DESC) = 1
),
sold AS (
    SELECT latest.*, coalesce(sum(quantity), 0) AS sold_since
    FROM latest
    LEFT JOIN sales_ledger AS sale
        ON sale.branch IS NOT DISTINCT FROM latest.branch
        AND sale.category IS NOT DISTINCT FROM latest.category
        AND sale_date > counted_on
    GROUP BY ALL
),
stock AS (SELECT *, greatest(on_hand + coalesce(on_order, 0) - sold_since, 0) AS held FROM sold)
SELECT points.branch, points.category, reorder_point, counted_on,
       sold_since::DOUBLE AS sold_since, held::DOUBLE AS stock_position,
       CASE WHEN held >= reorder_point::DECIMAL(30, 6) THEN 0
            ELSE ceil((reorder_point::DECIMAL(30, 6) - held) / per_case) * per_case
       END::BIGINT AS order_units,
       CASE WHEN held IS NULL THEN 'uncounted' WHEN order_units > 0 THEN 'order' ELSE 'enough' END
           AS status
FROM points
SEMI JOIN trading ON trading.branch IS NOT DISTINCT FROM points.branch
LEFT JOIN stock
    ON stock.branch IS NOT DISTINCT FROM points.branch
    AND stock.category IS NOT DISTINCT FROM points.category
