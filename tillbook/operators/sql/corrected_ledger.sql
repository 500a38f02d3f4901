-- The ledger with each invoice's latest applicable correction in force.
WITH winners AS (
    SELECT *
    FROM ledger_corrections
    WHERE is_void OR (unit_price IS NOT NULL AND quantity IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT *, NULL::BIGINT AS correction_id FROM sales_ledger ANTI JOIN winners USING (invoice_id)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, is_void) FROM winners WHERE NOT is_void
