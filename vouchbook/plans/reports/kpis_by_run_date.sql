-- Every manager's city and figures for each run date from 2024-02-25 through 2024-03-22.
-- uses: manager_dominant_city, daily_kpi_history
WITH calendar AS (
    SELECT DATE '2024-02-25' + unnest(range(27))::INT AS as_of, city, manager_name
    FROM manager_dominant_city
)
SELECT as_of, city, manager_name, coalesce(COLUMNS('^(yd|mtd|net)_'), 0)
FROM calendar
LEFT JOIN daily_kpi_history USING (as_of, manager_name)
