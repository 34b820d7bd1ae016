-- Order value and reward cost by cost city, month and billing type, with subtotals.
-- uses: kept_rows
SELECT
    (3 - bit_count(grouping(cost_city, order_month, billing_type)))::INT AS level,
    cost_city, order_month, billing_type,
    count(*) AS entries,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(order_amount), 0)::DECIMAL(32, 2) AS order_total,
    coalesce(sum(reward_amount), 0)::DECIMAL(32, 2) AS reward_total
FROM (SELECT *, date_trunc('month', ordered_at)::DATE AS order_month FROM kept_rows)
GROUP BY ROLLUP (cost_city, order_month, billing_type)
HAVING entries > 0
