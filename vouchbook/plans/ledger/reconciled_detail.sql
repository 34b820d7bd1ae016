-- The ledger after reconciliation, in time order.
-- uses: kept_rows
SELECT * EXCLUDE (order_type, adjust_reason, reward_id)
FROM kept_rows
ORDER BY ordered_at NULLS FIRST
