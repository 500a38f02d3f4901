SELECT row_number() OVER () AS position, *,
       (SELECT count(*) FROM ({{top_selling_products}})) AS report_rows
FROM ({{top_selling_products}} LIMIT 3)
