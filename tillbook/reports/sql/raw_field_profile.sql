WITH raw AS (FROM pos_export),
fields AS (
    SELECT unnest(['branch', 'city', 'category', 'payment_method', 'unit_price', 'quantity',
                   'sale_date', 'rating', 'profit_margin', 'sale_time']) AS field_name,
           unnest(range(10)) AS place
),
cells AS (
    SELECT markers, unnest(range(10)) AS place,
           unnest([branch, city, category, payment_method, unit_price, quantity,
                   sale_date, rating, profit_margin, sale_time]) AS cell,
           unnest([false, false, false, false, bad_price, bad_quantity,
                   bad_date, bad_rating, bad_margin,
                   NOT regexp_full_match(sale_time, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')]) AS bad
    FROM ({{screened_rows}})
),
present AS (SELECT place, bad, if(cell IN markers, NULL, cell) AS cell FROM cells)
SELECT field_name, count(present.place) AS row_count,
       row_count - count(cell) AS missing_count,
       count(cell) FILTER (bad) AS unreadable_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell)) AS max_length
FROM fields LEFT JOIN present ON fields.place = present.place
GROUP BY field_name
