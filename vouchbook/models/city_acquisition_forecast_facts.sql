-- Each city's new-customer orders in the first two weeks of March, and its earlier daily mean.
-- uses: live_rewards
WITH bookings AS (
    SELECT
        reward_city_id,
        create_time::DATE AS booked_on,
        DATE '2024-03-01' + unnest(range(14))::INT AS order_date
    FROM live_rewards
    WHERE is_acquisition AND is_master AND reward_city_id IS NOT NULL
)
SELECT
    reward_city_id, order_date,
    count(*) FILTER (booked_on = order_date) AS actual,
    count(*) FILTER (booked_on BETWEEN '2024-02-02' AND '2024-02-29') / 28 AS baseline
FROM bookings
GROUP BY reward_city_id, order_date
HAVING min(booked_on) < DATE '2024-03-01'
