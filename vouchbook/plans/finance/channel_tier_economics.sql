-- People, totals and the median order per month and tier.
-- uses: kept_rows
SELECT
    date_trunc('month', ordered_at)::DATE AS order_month,
    coalesce(channel_tier, '未知') AS channel_tier,
    count(DISTINCT referrer_id) AS referrers,
    count(DISTINCT invitee_id) FILTER (billing_type = '有效拉新') AS acquired,
    coalesce(sum(order_amount), 0)::DECIMAL(32, 2) AS order_total,
    coalesce(sum(reward_amount), 0)::DECIMAL(32, 2) AS reward_total,
    reward_total::DOUBLE / nullif(acquired, 0) AS reward_per_acquired,
    median(order_amount::DECIMAL(23, 3))::DOUBLE AS median_order
FROM kept_rows
WHERE ordered_at IS NOT NULL
GROUP BY 1, 2
