"""Reports: functions that transform a sales DataFrame into a DataFrame of metrics.

Unless a report states otherwise, all rows are included without deduplication; names are matched
exactly and null forms its own group; sums and means ignore nulls; ties are broken by name, nulls
first. Exact metrics keep their decimal type.
"""
