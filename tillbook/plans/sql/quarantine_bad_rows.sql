WITH raw AS (FROM pos_export)
SELECT invoice_id, branch, city, category, unit_price, quantity, sale_date, sale_time,
       payment_method, rating, profit_margin, outcome AS reason
FROM ({{screened_rows}})
WHERE outcome NOT IN ('kept', 'dropped')
