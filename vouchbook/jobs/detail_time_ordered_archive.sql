-- The reconciled detail numbered in time order.
-- uses: kept_rows
SELECT
    row_number() OVER (ORDER BY ordered_at NULLS FIRST, reward_id) AS line_no,
    coalesce(strftime(ordered_at, '%Y-%m'), 'undated') AS archive_month,
    reward_id, order_id, ordered_at, reward_amount
FROM kept_rows
