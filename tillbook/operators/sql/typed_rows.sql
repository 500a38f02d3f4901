-- The rows of a relation named raw with their fields typed, usable or not.
SELECT * REPLACE (
           if(branch IN markers, NULL, branch) AS branch,
           if(city IN markers, NULL, city) AS city,
           if(category IN markers, NULL, category) AS category,
           price_value AS unit_price,
           quantity_value AS quantity,
           date_value AS sale_date,
           if(sale_time IN markers, NULL, sale_time) AS sale_time,
           if(payment_method IN markers, NULL, payment_method) AS payment_method,
           rating_value AS rating,
           margin_value AS profit_margin),
       (price_value::DECIMAL(20, 2) * quantity_value)::DECIMAL(24, 4) AS total_revenue,
       (total_revenue * margin_value)::DECIMAL(28, 6) AS profit
FROM ({{screened_rows}})
