-- Each order's enriched rows and what reconciliation keeps of them.
-- uses: kept_rows
SELECT
    order_id, order_rows,
    order_id IN (SELECT order_num FROM override_orders) AS is_override,
    count(reward_id) AS kept_rows,
    coalesce(sum(reward_amount), 0)::DECIMAL(32, 2) AS kept_reward,
    max(reward_id) AS last_kept_id
FROM (SELECT order_id, count(*) AS order_rows FROM enriched_ledger GROUP BY order_id)
LEFT JOIN kept_rows USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id, order_rows
