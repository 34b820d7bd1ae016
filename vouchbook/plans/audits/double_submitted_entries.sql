-- Live entries that equal an earlier one in everything but the id.
-- uses: live_rewards
SELECT
    reward_id,
    min(reward_id) OVER twins AS original_id,
    order_num, reward,
    count(*) OVER twins AS copies
FROM live_rewards
WHERE order_num IS NOT NULL
WINDOW twins AS (
    PARTITION BY
        order_num, openid, invitee_openid, biz_manager, reward_city_id, order_amount, reward,
        create_time, order_type, channel_level, record_type, status, adjust_reasons, is_deleted
)
QUALIFY reward_id <> original_id
