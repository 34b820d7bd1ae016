-- The four traits by which referrers are segmented.
-- uses: live_rewards
SELECT
    openid,
    count(DISTINCT invitee_openid) FILTER (is_acquisition) AS acquired,
    count(*) FILTER (order_type IN ('RENEWAL', 'order_reward', '续租')) AS renewals,
    count(DISTINCT create_time::DATE) AS active_days,
    (DATE '2024-03-15' - max(create_time)::DATE)::INT AS idle_days
FROM live_rewards
WHERE openid IS NOT NULL AND create_time < DATE '2024-03-15'
GROUP BY openid
