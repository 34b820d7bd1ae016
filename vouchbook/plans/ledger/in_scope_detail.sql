-- The reconciled rows without referrers from excluded home cities.
-- uses: kept_rows
SELECT
    reward_id, order_id, referrer_id, invitee_id, referrer_name, referrer_city,
    referrer_created_at, manager_name, ordered_at, billing_type
FROM kept_rows
WHERE NOT EXISTS (SELECT 1 FROM city_rules WHERE is_excluded AND city_name = referrer_city)
