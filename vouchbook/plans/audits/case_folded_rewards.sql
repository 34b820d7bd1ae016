-- The ledger with orders and statuses in lower case, and miscased codes put right.
-- uses: code_labels
WITH folded AS (
    SELECT
        reward_id,
        translate(
            COLUMNS('^(order_num|order_type|channel_level|record_type|status)$'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        )
    FROM rewards
)
SELECT rewards.* REPLACE (
    folded.order_num AS order_num,
    folded.status AS status,
    coalesce(billing.code, rewards.order_type) AS order_type,
    coalesce(tier.code, rewards.channel_level) AS channel_level,
    coalesce(kind.code, rewards.record_type) AS record_type
)
FROM rewards
JOIN folded USING (reward_id)
LEFT JOIN code_labels AS billing
    ON billing.field_name = 'order_type' AND lower(billing.code) = folded.order_type
LEFT JOIN code_labels AS tier
    ON tier.field_name = 'channel_level' AND lower(tier.code) = folded.channel_level
LEFT JOIN code_labels AS kind
    ON kind.field_name = 'record_type' AND lower(kind.code) = folded.record_type
