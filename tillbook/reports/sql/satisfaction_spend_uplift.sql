WITH outlets AS (
    SELECT branch, city,
           count(*) FILTER (rating < 6) AS low_count,
           count(*) FILTER (rating >= 8) AS high_count,
           sum(revenue) FILTER (rating < 6) AS low,
           sum(revenue) FILTER (rating >= 8) AS high
    FROM ({{ledger_sales}})
    GROUP BY ALL
)
SELECT branch, city, low_count, high_count,
       low / low_count AS avg_low_basket,
       high / high_count AS avg_high_basket,
       if(low > 0, 100 * ((high * low_count - low * high_count) / (low * high_count)), NULL)
           AS uplift_pct
FROM outlets
