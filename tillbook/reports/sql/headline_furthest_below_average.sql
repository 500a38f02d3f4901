SELECT row_number() OVER () AS position, *,
       (SELECT count(*) FROM ({{underperforming_branches}})) AS report_rows
FROM (FROM ({{underperforming_branches}}) LIMIT 5)
