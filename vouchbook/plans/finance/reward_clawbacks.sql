-- Reversed orders whose paid reward has not been taken back in full.
-- uses: live_rewards
WITH payments AS (
    SELECT order_num, (reward::DECIMAL(19, 0) * 0.01)::DECIMAL(32, 2) AS paid
    FROM live_rewards
    WHERE NOT is_reversal AND status = 'paid' AND reward IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_num ORDER BY create_time DESC NULLS LAST, reward_id DESC
    ) = 1
),
reversed AS (
    SELECT
        order_num,
        count(*) AS reversals,
        max(create_time) AS last_reversed_at,
        (coalesce(sum(reward), 0) * -0.01)::DECIMAL(32, 2) AS taken_back
    FROM live_rewards
    WHERE is_reversal
    GROUP BY order_num
)
SELECT
    order_num, reversals, last_reversed_at, paid, taken_back,
    (paid - taken_back)::DECIMAL(32, 2) AS outstanding
FROM payments
JOIN reversed USING (order_num)
WHERE paid > 0 AND outstanding > 0
