-- The share of orders reversed and the median delay, per manager account and month.
-- uses: order_outcomes
SELECT
    biz_manager,
    date_trunc('month', create_time)::DATE AS order_month,
    count(*) AS order_count,
    count(reversed_at) AS reversed_count,
    reversed_count / order_count AS reversal_rate,
    median(epoch_us(reversed_at) - epoch_us(create_time)) / 3.6e9 AS median_hours
FROM order_outcomes
WHERE biz_manager IS NOT NULL
GROUP BY biz_manager, order_month
