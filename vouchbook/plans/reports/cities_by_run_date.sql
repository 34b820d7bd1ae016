-- The managers' figures added up by run date and city.
-- uses: kpis_by_run_date
SELECT as_of, city, count(*) AS manager_count, sum(COLUMNS('^(yd|mtd|net)_'))::BIGINT
FROM kpis_by_run_date
GROUP BY as_of, city
