-- Each booked order's opening entry and the time of its first reversal from then on.
-- uses: live_rewards
WITH openings AS (
    SELECT *
    FROM live_rewards
    WHERE is_master AND order_num IS NOT NULL AND create_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_num ORDER BY create_time, reward_id) = 1
)
SELECT
    *,
    (
        SELECT min(later.create_time)
        FROM live_rewards AS later
        WHERE later.order_num = openings.order_num
            AND later.is_reversal
            AND later.create_time >= openings.create_time
    ) AS reversed_at
FROM openings
