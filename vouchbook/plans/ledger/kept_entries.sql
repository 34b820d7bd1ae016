-- Each ledger entry with a row in the reconciled detail, once.
-- uses: kept_rows
SELECT DISTINCT
    reward_id, order_id, referrer_id, invitee_id, order_amount, reward_amount, ordered_at,
    billing_type, status
FROM kept_rows
