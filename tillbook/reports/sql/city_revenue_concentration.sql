WITH cities AS (SELECT city, sum(revenue) AS revenue FROM ({{ledger_sales}}) GROUP BY ALL)
SELECT city, row_number() OVER ranking AS position, revenue::DOUBLE AS total_revenue,
       revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM cities
WINDOW ranking AS (ORDER BY revenue DESC, city NULLS FIRST)
