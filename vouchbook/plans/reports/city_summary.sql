-- The city report.
-- uses: cities_by_run_date
SELECT * EXCLUDE (as_of)
FROM cities_by_run_date
WHERE as_of = DATE '2024-03-15'
ORDER BY mtd_acquired DESC, city
