WITH raw AS ({{read_export_files}}),
complete AS (
    SELECT file_id
    FROM ({{export_columns}})
    WHERE field_name IN ('unit_price', 'quantity', 'sale_date', 'profit_margin')
    GROUP BY file_id
    HAVING count(*) = 4
),
judged AS (
    SELECT file_id,
           CASE WHEN file_id NOT IN (FROM complete) THEN 'missing_column'
                WHEN bool_or(too_many_fields) THEN 'too_many_fields'
                WHEN bool_or(bad_price) THEN 'bad_price'
                WHEN bool_or(outcome NOT IN ('kept', 'dropped')) THEN 'bad_value'
                ELSE 'loaded' END AS verdict,
           count(line_no) AS record_count,
           count(total_revenue) AS priced,
           coalesce(sum(total_revenue), 0) AS revenue
    FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN ({{typed_rows}}) USING (file_id)
    GROUP BY file_id
)
SELECT file_id, verdict, record_count,
       if(verdict = 'loaded', priced, 0) AS rows_loaded,
       if(verdict = 'loaded', revenue, 0)::DOUBLE AS total_revenue
FROM judged
