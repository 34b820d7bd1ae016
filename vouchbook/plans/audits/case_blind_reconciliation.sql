-- The rows kept when ASCII case is ignored in orders, codes and statuses.
-- uses: kept_rows, case_folded_rewards, case_folded_overrides
WITH blind AS (
    WITH rewards AS (FROM case_folded_rewards), override_orders AS (FROM case_folded_overrides)
    SELECT * FROM (${kept_rows})
)
SELECT
    reward_id, order_num AS order_id, billing_type, channel_tier, record_kind,
    reward_id IN (SELECT reward_id FROM kept_rows) AS kept_when_exact
FROM blind
JOIN rewards USING (reward_id)
