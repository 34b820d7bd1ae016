-- The referrer report.
-- uses: referrers_by_run_date
SELECT * EXCLUDE (as_of, row_no)
FROM referrers_by_run_date
WHERE as_of = DATE '2024-03-15'
ORDER BY row_no
