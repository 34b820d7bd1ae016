-- Bookings and the reversals of their orders within seven days.
-- uses: live_rewards
SELECT
    booking.reward_id AS master_id,
    reversal.reward_id AS reversal_id,
    order_num, booking.openid, booking.reward,
    booking.create_time AS booked_at,
    reversal.create_time AS reversed_at
FROM live_rewards AS booking
JOIN live_rewards AS reversal USING (order_num)
WHERE booking.is_master
    AND reversal.is_reversal
    AND reversed_at BETWEEN booked_at AND booked_at + INTERVAL 168 HOUR
