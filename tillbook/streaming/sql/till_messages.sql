-- Each till message once, typed, with its sale moment and its delay in seconds.
WITH raw AS (SELECT DISTINCT * FROM till_feed)
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       CASE WHEN regexp_full_match(sale_time, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN sale_date + try_strptime(sale_time, '%H:%M:%S')::TIME END AS sold_at,
       (epoch_us(received_at) - epoch_us(sold_at)) / 1000000 AS delay
FROM ({{typed_rows}})
