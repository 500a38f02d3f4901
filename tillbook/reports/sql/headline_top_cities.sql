SELECT row_number() OVER () AS position, *,
       (SELECT count(*) FROM ({{high_revenue_cities}})) AS report_rows
FROM (FROM ({{high_revenue_cities}}) LIMIT 5)
