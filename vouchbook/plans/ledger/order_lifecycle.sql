-- Each order's live entries summed up in time order.
-- uses: live_rewards, decoded_entries
SELECT
    order_num,
    count(*) AS entries,
    count(*) FILTER (record_kind = '调整单') AS adjustments,
    count(*) FILTER (is_reversal) AS reversals,
    string_agg(coalesce(record_kind, '?'), '>' ORDER BY create_time NULLS FIRST, reward_id)
        AS kind_path,
    min(create_time) AS first_at,
    max(create_time) AS last_at,
    min(create_time) FILTER (is_reversal) AS reversed_at,
    last(reward ORDER BY create_time NULLS FIRST, reward_id) AS last_reward
FROM live_rewards
JOIN decoded_entries USING (reward_id)
WHERE order_num IS NOT NULL
GROUP BY order_num
