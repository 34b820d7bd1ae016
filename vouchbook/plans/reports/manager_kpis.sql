-- Every manager's figures for yesterday and month to date.
-- uses: kpis_by_run_date
SELECT * EXCLUDE (as_of)
FROM kpis_by_run_date
WHERE as_of = DATE '2024-03-15'
