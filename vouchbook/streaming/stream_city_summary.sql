-- The city report for 2024-03-22, from the ledger after all changes.
-- uses: ledger_change_merge
WITH rewards AS (FROM ledger_change_merge)
SELECT * EXCLUDE (as_of)
FROM (${cities_by_run_date})
WHERE as_of = DATE '2024-03-22'
