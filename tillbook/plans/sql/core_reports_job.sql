SELECT * EXCLUDE (report_group) FROM ({{control_sheet}}) WHERE report_group = 'core'
