SELECT category, unit_price, count(*) AS estimated_count,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM sales_ledger
GROUP BY 1, 2
QUALIFY 1000 * estimated_count >= total_rows
