-- How often each of the six lookups has no key or finds nothing.
-- uses: live_rewards
WITH checks (lookup_name, lookup_key, found) AS (
    SELECT 'cost_city', reward_city_id::VARCHAR, reward_city_id IN (SELECT id FROM cities)
    FROM live_rewards
    UNION ALL
    SELECT 'invitee', invitee_openid, invitee_openid IN (SELECT openid FROM users) FROM live_rewards
    UNION ALL
    SELECT 'referrer', openid, openid IN (SELECT openid FROM users) FROM live_rewards
    UNION ALL
    SELECT 'signup', openid, openid IN (SELECT openid FROM referrers) FROM live_rewards
    UNION ALL
    SELECT 'manager', biz_manager, biz_manager IN (SELECT openid FROM users) FROM live_rewards
    UNION ALL
    SELECT 'home_city', city_id::VARCHAR, city_id IN (SELECT id FROM cities) FROM referrers
),
lookups (lookup_name) AS (
    VALUES ('cost_city'), ('invitee'), ('referrer'), ('signup'), ('manager'), ('home_city')
)
SELECT
    lookup_name,
    count(checks.lookup_name) AS checked_rows,
    checked_rows - count(lookup_key) AS null_keys,
    count(lookup_key) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT lookup_key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM lookups
LEFT JOIN checks USING (lookup_name)
GROUP BY lookup_name
