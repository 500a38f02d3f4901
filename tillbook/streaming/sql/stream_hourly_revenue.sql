SELECT date_trunc('hour', sold_at) AS hour_start, category, count(*) AS transaction_count,
       sum(quantity)::DOUBLE AS total_units, sum(total_revenue)::DOUBLE AS total_revenue
FROM ({{till_messages}})
WHERE outcome = 'kept' AND delay BETWEEN 0 AND 86400
GROUP BY ALL
