-- Live entries under the reports' column names, with labels and amounts in major units.
-- uses: live_rewards, code_labels
SELECT
    reward_id,
    order_num AS order_id,
    openid AS referrer_id,
    invitee_openid AS invitee_id,
    biz_manager AS manager_id,
    reward_city_id,
    (order_amount::DECIMAL(19, 0) * 0.01)::DECIMAL(22, 2) AS order_amount,
    (reward::DECIMAL(19, 0) * 0.01)::DECIMAL(22, 2) AS reward_amount,
    create_time AS ordered_at,
    order_type,
    coalesce(billing.label, order_type) AS billing_type,
    coalesce(tier.label, channel_level) AS channel_tier,
    coalesce(kind.label, record_type) AS record_kind,
    status,
    coalesce(adjust_reasons, '无') AS adjust_reason
FROM live_rewards
LEFT JOIN code_labels AS billing ON billing.field_name = 'order_type' AND billing.code = order_type
LEFT JOIN code_labels AS tier ON tier.field_name = 'channel_level' AND tier.code = channel_level
LEFT JOIN code_labels AS kind ON kind.field_name = 'record_type' AND kind.code = record_type
