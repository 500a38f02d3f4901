SELECT sum(avg_customer_rating::DECIMAL(20, 2) * transaction_count)::DOUBLE
           / sum(transaction_count) AS avg_rating_weighted
FROM ({{branch_performance}})
