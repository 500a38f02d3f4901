WITH raw AS (FROM pos_export),
checks AS (
    SELECT unnest(['bad_price', 'bad_quantity', 'bad_date', 'bad_rating', 'bad_margin',
                   'long_branch', 'long_payment_method', 'long_city', 'long_category'])
               AS check_name,
           unnest(range(9)) AS place
),
results AS (
    SELECT invoice_id, lacks_amount, unnest(range(9)) AS place,
           unnest([bad_price, bad_quantity, bad_date, bad_rating, bad_margin,
                   length(branch) > 20, length(payment_method) > 20,
                   length(city) > 50, length(category) > 50]) AS failed
    FROM ({{screened_rows}})
),
seen AS (FROM results WHERE place = 0 OR NOT lacks_amount)
SELECT check_name, count(seen.place) AS rows_checked,
       count(*) FILTER (failed) AS rows_failed,
       min(invoice_id) FILTER (failed) AS first_invoice_id,
       sum(count(*) FILTER (failed)) OVER () = 0 AS load_allowed
FROM checks LEFT JOIN seen ON checks.place = seen.place
GROUP BY check_name
