SELECT CASE WHEN rating < 6 THEN '1. Low (below 6)'
            WHEN rating < 8 THEN '2. Medium (6-8)'
            ELSE '3. High (8+)' END AS rating_tier,
       count(*) AS transaction_count,
       round(sum(revenue) * 10000 / (100 * count(*))) / 100 AS avg_transaction_value,
       round(sum(quantity) * 100 / count(*)) / 100 AS avg_items_per_basket
FROM ({{ledger_sales}})
GROUP BY ALL
ORDER BY 1
