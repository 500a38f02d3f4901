SELECT report, position, label, figures[1]::BIGINT AS transaction_count, figures[-1] AS last_figure
FROM ({{report_lines}})
WHERE report_group = 'customer'
