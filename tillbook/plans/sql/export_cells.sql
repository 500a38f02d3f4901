-- Every field of every delivered line, unquoted, with its place in the line.
WITH split AS (
    SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM export_lines
    WHERE line_no = 1 OR (line_no > 1 AND line_text <> '')
),
placed AS (
    SELECT file_id, line_no, unnest(cells) AS cell, unnest(range(len(cells))) AS place FROM split
)
SELECT file_id, line_no, place,
       if(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell) AS cell
FROM placed
