-- The rows of a relation named raw, with what each field reads as and the row's outcome.
WITH marked AS (
    SELECT *, ({{missing_markers}}) AS markers,
           trim(replace(unit_price, '$', ''), ' ') AS price_text,
           regexp_extract(sale_date, '^(\d\d?)/(\d\d?)/(\d\d)$', ['d', 'm', 'y']) AS dmy
    FROM raw
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?|\d*\.\d\d?0*)')
                THEN TRY_CAST(price_text AS DECIMAL(12, 2)) END AS price_value,
           CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?(\d+\.?|\d*\.\d\d?0*)')
                THEN TRY_CAST(quantity AS DECIMAL(12, 2)) END AS quantity_value,
           CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?(\d+\.?|\d*\.\d0*)')
                THEN TRY_CAST(rating AS DECIMAL(4, 1)) END AS rating_value,
           CASE WHEN regexp_full_match(trim(profit_margin, ' '), '[+-]?(\d+\.?|\d*\.\d\d?0*)')
                THEN TRY_CAST(profit_margin AS DECIMAL(4, 2)) END AS margin_value,
           try_strptime(if(dmy.y < '69', '20', '19') || dmy.y || '-' || dmy.m || '-' || dmy.d,
                        '%Y-%m-%d')::DATE AS date_value
    FROM marked
),
judged AS (
    SELECT *,
           coalesce(unit_price, '') IN markers OR coalesce(quantity, '') IN markers AS lacks_amount,
           price_value IS NULL AND NOT coalesce(unit_price, '') IN markers AS bad_price,
           quantity_value IS NULL AND NOT coalesce(quantity, '') IN markers AS bad_quantity,
           date_value IS NULL AND NOT coalesce(sale_date, '') IN markers AS bad_date,
           rating_value IS NULL AND NOT coalesce(rating, '') IN markers AS bad_rating,
           margin_value IS NULL AND NOT coalesce(profit_margin, '') IN markers AS bad_margin
    FROM parsed
)
SELECT *,
       CASE WHEN bad_price THEN 'bad_price'
            WHEN lacks_amount THEN 'dropped'
            WHEN bad_quantity THEN 'bad_quantity'
            WHEN bad_date THEN 'bad_date'
            WHEN bad_rating THEN 'bad_rating'
            WHEN bad_margin THEN 'bad_margin'
            ELSE 'kept' END AS outcome
FROM judged
