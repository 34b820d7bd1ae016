-- February's orders and whether they were reversed within two weeks.
-- uses: order_outcomes
SELECT
    order_num,
    create_time AS opened_at,
    coalesce(reversed_at <= create_time + INTERVAL 336 HOUR, false) AS was_reversed
FROM order_outcomes
WHERE date_trunc('month', create_time) = DATE '2024-02-01'
