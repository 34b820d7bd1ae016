-- The entries that are not soft-deleted, with tests of their type.
SELECT
    *,
    coalesce(order_type IN ('COMMON', '有效拉新'), false) AS is_acquisition,
    coalesce(record_type IN ('master', '主记录'), false) AS is_master,
    coalesce(
        record_type IN ('unbind_rentals', '退租', 'forfeiture', '作废')
        OR (
            record_type IN ('adjustment', '调整单')
            AND regexp_matches(adjust_reasons, '退租|租金退款|老用户')
        ),
        false
    ) AS is_reversal
FROM rewards
WHERE is_deleted = 0 AND status <> 'deleted'
