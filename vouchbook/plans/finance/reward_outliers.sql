-- Bookings whose reward is more than five times the median of their type and tier.
-- uses: live_rewards
SELECT
    reward_id, order_type, channel_level, reward,
    count(*) OVER peers AS peer_count,
    median(reward) OVER peers AS peer_median,
    reward / peer_median AS times_median
FROM live_rewards
WHERE is_master AND reward > 0
WINDOW peers AS (PARTITION BY order_type, channel_level)
QUALIFY reward > 5 * peer_median
