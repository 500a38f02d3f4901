WITH sales AS ({{ledger_sales}})
SELECT 'branch' AS lookup_column, count(*) AS transaction_count,
       sum(revenue)::DOUBLE AS total_revenue
FROM sales WHERE branch = 'BR000002'
UNION ALL
SELECT 'city', count(*), sum(revenue)::DOUBLE FROM sales WHERE city = 'Vélmorra'
UNION ALL
SELECT 'category', count(*), sum(revenue)::DOUBLE
FROM sales WHERE category = 'Toys, games and puzzles'
UNION ALL
SELECT 'sale_date', count(*), sum(revenue)::DOUBLE
FROM sales WHERE sale_date BETWEEN DATE '2022-11-20' AND DATE '2022-12-10'
UNION ALL
SELECT 'payment_method', count(*), sum(revenue)::DOUBLE
FROM sales WHERE payment_method = 'Gift voucher'
