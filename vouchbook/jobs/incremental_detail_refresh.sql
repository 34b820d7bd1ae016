-- The detail reconciled afresh from the ledger after all changes.
-- uses: ledger_change_merge
WITH rewards AS (FROM ledger_change_merge)
SELECT * EXCLUDE (order_type, adjust_reason)
FROM (${kept_rows})
