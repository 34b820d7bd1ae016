-- The three reports stacked.
-- uses: city_summary, manager_scorecard, referrer_report
SELECT
    DATE '2024-03-15' AS as_of, report, city, manager_name, referrer_name, referrer_created_at,
    manager_count, yd_referrers, mtd_referrers, yd_active, mtd_active, net_active,
    yd_acquired, mtd_acquired, month_acquired, lifetime_acquired
FROM (
    SELECT 'city_summary' AS report, * FROM city_summary
    UNION ALL BY NAME
    SELECT 'manager_scorecard' AS report, * FROM manager_scorecard
    UNION ALL BY NAME
    SELECT 'referrer_report' AS report, * FROM referrer_report
)
