SELECT ({{total_network_revenue}}) AS total_network_revenue,
       ({{revenue_gap_pct}}) AS revenue_gap_pct,
       ({{avg_rating_weighted}}) AS avg_rating_weighted
