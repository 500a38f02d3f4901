SELECT * FROM ({{corrected_ledger}})
