SELECT sum(revenue)::DOUBLE AS total_network_revenue
FROM (SELECT round(sum(revenue), 2) AS revenue FROM ({{ledger_sales}}) GROUP BY branch, city)
