-- The entries with a reason from February on, and whether they are reversals.
-- uses: live_rewards
SELECT reward_id, is_reversal
FROM live_rewards
WHERE create_time >= DATE '2024-02-01' AND trim(adjust_reasons, ' ') <> ''
