-- For each row of an ordinary order, whether reconciliation drops it.
-- uses: enriched_ledger
WITH sizes AS (
    SELECT order_id, count(*) AS order_rows
    FROM enriched_ledger
    ANTI JOIN override_orders ON order_num = order_id
    GROUP BY order_id
)
SELECT
    reward_id, order_id, record_kind, order_rows,
    regexp_matches(adjust_reason, '退租|租金退款|老用户') AS has_keyword,
    (order_rows > 1 AND (has_keyword OR record_kind IS DISTINCT FROM '调整单'))::INT AS is_abnormal
FROM enriched_ledger
JOIN sizes USING (order_id)
