SELECT first(city ORDER BY spelling_rows DESC, city) AS city,
       count(DISTINCT city) AS spelling_count,
       count(DISTINCT lower(strip_accents(branch))) AS branch_count,
       count(*) AS transaction_count,
       round(sum(revenue), 2)::DOUBLE AS total_revenue
FROM (
    SELECT *, lower(strip_accents(city)) AS place,
           count(*) OVER (PARTITION BY city) AS spelling_rows
    FROM ({{ledger_sales}})
)
GROUP BY place
