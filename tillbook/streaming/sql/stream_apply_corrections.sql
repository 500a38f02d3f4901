SELECT branch, city, count(*) AS row_count, count(correction_id) AS corrected_rows,
       sum(unit_price::DECIMAL(20, 2) * quantity)::DOUBLE AS total_revenue
FROM ({{corrected_ledger}})
GROUP BY ALL
