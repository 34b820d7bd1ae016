-- The city report's month-to-date sums beside the numbers of distinct people.
-- uses: city_summary
WITH people AS (
    SELECT
        city,
        count(DISTINCT referrer_id) AS referrers,
        count(DISTINCT invitee_id) FILTER (billing_type = '有效拉新') AS acquired
    FROM in_scope_detail
    JOIN manager_dominant_city USING (manager_name)
    WHERE ordered_at >= DATE '2024-03-01' AND ordered_at < DATE '2024-03-15'
    GROUP BY city
)
SELECT
    city,
    mtd_referrers AS summed_referrers,
    coalesce(referrers, 0) AS distinct_referrers,
    mtd_acquired AS summed_acquired,
    coalesce(acquired, 0) AS distinct_acquired
FROM city_summary
LEFT JOIN people USING (city)
