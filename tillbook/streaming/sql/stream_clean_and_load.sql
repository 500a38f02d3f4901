SELECT message_id, received_at, invoice_id, branch, city, category, unit_price, quantity,
       sale_date, sale_time, payment_method, rating, profit_margin, total_revenue, profit
FROM ({{till_messages}})
WHERE outcome = 'kept'
