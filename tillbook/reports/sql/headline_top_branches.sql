SELECT row_number() OVER () AS position, *,
       (SELECT count(*) FROM ({{branch_performance}})) AS report_rows
FROM ({{branch_performance}} LIMIT 5)
