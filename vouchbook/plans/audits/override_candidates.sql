-- Booked orders that have no reversal and yet no row in the detail.
-- uses: kept_rows
SELECT
    order_num,
    count(*) AS entries,
    count(*) FILTER (is_master) AS bookings,
    bool_or(is_acquisition) AS is_acquisition,
    max(create_time) AS last_at,
    if(entries > 1, 'several_entries', 'repeated_lookup_key') AS cause
FROM live_rewards
ANTI JOIN kept_rows ON order_id = order_num
WHERE order_num IS NOT NULL
GROUP BY order_num
HAVING bookings > 0 AND NOT bool_or(is_reversal)
