SELECT branch, city, transaction_count, avg_customer_rating AS avg_rating
FROM ({{branch_performance}})
WHERE transaction_count >= 30
ORDER BY 4 NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10
