WITH cells AS (
    SELECT *, ({{missing_markers}}) AS markers,
           coalesce(max(place) OVER (PARTITION BY file_id, line_no)
                        > max(place) FILTER (line_no = 1) OVER (PARTITION BY file_id),
                    false) AS too_many_fields
    FROM ({{export_cells}})
),
named AS (
    SELECT file_id, line_no, too_many_fields, field_name,
           if(too_many_fields OR cell IN markers, NULL, cell) AS cell
    FROM cells LEFT JOIN ({{export_columns}}) USING (file_id, place)
    WHERE line_no > 1
)
SELECT file_id, line_no,
       max(cell) FILTER (field_name = 'invoice_id') AS invoice_id,
       max(cell) FILTER (field_name = 'branch') AS branch,
       max(cell) FILTER (field_name = 'city') AS city,
       max(cell) FILTER (field_name = 'category') AS category,
       max(cell) FILTER (field_name = 'unit_price') AS unit_price,
       max(cell) FILTER (field_name = 'quantity') AS quantity,
       max(cell) FILTER (field_name = 'sale_date') AS sale_date,
       max(cell) FILTER (field_name = 'sale_time') AS sale_time,
       max(cell) FILTER (field_name = 'payment_method') AS payment_method,
       max(cell) FILTER (field_name = 'rating') AS rating,
       max(cell) FILTER (field_name = 'profit_margin') AS profit_margin,
       too_many_fields
FROM named
GROUP BY ALL
