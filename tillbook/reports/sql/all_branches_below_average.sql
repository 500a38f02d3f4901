SELECT * EXCLUDE (network_avg_revenue) FROM ({{branches_below_average}})
