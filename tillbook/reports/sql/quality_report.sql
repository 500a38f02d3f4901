WITH raw AS (FROM pos_export)
SELECT count(*) AS rows_in,
       count(*) FILTER (outcome = 'kept') AS rows_kept,
       count(*) FILTER (outcome = 'dropped') AS rows_dropped,
       rows_in - rows_kept - rows_dropped AS rows_malformed,
       count(*) FILTER (coalesce(unit_price, '') IN markers) AS missing_price,
       count(*) FILTER (coalesce(quantity, '') IN markers) AS missing_quantity,
       100 * rows_dropped / nullif(rows_in, 0) AS dropped_pct
FROM ({{screened_rows}})
