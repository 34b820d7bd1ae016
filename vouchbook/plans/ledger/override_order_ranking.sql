-- The live entries of each hand-settled order, newest first.
-- uses: live_rewards
SELECT
    order_num AS order_id,
    count(reward_id) OVER (
        PARTITION BY order_num ORDER BY create_time DESC NULLS LAST, reward_id DESC
    ) AS recency_rank,
    reward_id, create_time, record_type,
    recency_rank = 1 AS is_kept
FROM (SELECT DISTINCT order_num FROM override_orders)
LEFT JOIN live_rewards USING (order_num)
