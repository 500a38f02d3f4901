-- Where each delivered file keeps each field.
SELECT file_id, field_name, min(place) AS place
FROM ({{export_cells}}) JOIN header_names ON cell = header_name
WHERE line_no = 1
GROUP BY ALL
