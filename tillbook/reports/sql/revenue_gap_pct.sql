SELECT sum(revenue_gap_vs_avg::DECIMAL(30, 2))::DOUBLE / nullif(max(network_avg_revenue), 0)
           AS revenue_gap_pct
FROM ({{underperforming_branches}})
