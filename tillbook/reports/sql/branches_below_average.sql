-- Every branch below the mean of the rounded branch revenues.
WITH outlets AS (
    SELECT branch, city,
           round(sum(revenue), 2) AS revenue,
           count(*) AS transaction_count,
           round(sum(rating) * 100 / count(rating)) / 100 AS avg_rating
    FROM ({{ledger_sales}})
    GROUP BY ALL
),
compared AS (SELECT *, sum(revenue) OVER () AS network, count(*) OVER () AS n FROM outlets)
SELECT branch, city,
       revenue::DOUBLE AS total_revenue,
       round(network * 100 / n) / 100 AS network_avg_revenue,
       round((revenue * n - network) * 100 / n) / 100 AS revenue_gap_vs_avg,
       rank() OVER (ORDER BY revenue) AS gap_rank,
       transaction_count, avg_rating
FROM compared
WHERE revenue * n < network
