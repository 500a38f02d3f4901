WITH ranges AS (
    SELECT category, min(unit_price) AS min_known_price, max(unit_price) AS max_known_price
    FROM sales_ledger
    GROUP BY ALL
)
SELECT message_id, branch, category, unit_price, min_known_price, max_known_price,
       CASE WHEN unit_price < min_known_price THEN 'below'
            WHEN unit_price > max_known_price THEN 'above'
            WHEN min_known_price IS NULL THEN 'unknown_category' END AS finding
FROM ({{stream_clean_and_load}}) LEFT JOIN ranges USING (category)
WHERE category IS NOT NULL AND finding IS NOT NULL
