-- Ledger rows with revenue, profit, month and the hour of a readable time.
SELECT *,
       unit_price::DECIMAL(20, 2) * quantity AS revenue,
       revenue * profit_margin AS profit,
       strftime(sale_date, '%Y-%m') AS sales_month,
       CASE WHEN regexp_full_match(sale_time, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN split_part(sale_time, ':', 1)::INTEGER END AS sale_hour
FROM sales_ledger
