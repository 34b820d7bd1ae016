-- For every ledger entry, the first rule that keeps it out of the reports.
-- uses: in_scope_detail
WITH enriched AS (
    SELECT reward_id, count(*) AS n FROM enriched_ledger GROUP BY reward_id
),
detail AS (
    SELECT reward_id, count(*) AS n FROM kept_rows GROUP BY reward_id
),
scoped AS (
    SELECT reward_id, count(manager_name) AS named FROM in_scope_detail GROUP BY reward_id
)
SELECT
    reward_id,
    CASE
        WHEN is_deleted IS DISTINCT FROM 0 THEN 'deleted_flag'
        WHEN status IS NULL OR status = 'deleted' THEN 'deleted_status'
        WHEN order_num IS NULL THEN 'no_order'
        WHEN detail.n IS NULL AND order_num IN (SELECT order_num FROM override_orders)
            THEN 'superseded'
        WHEN detail.n IS NULL THEN 'abnormal'
        WHEN named IS NULL THEN 'excluded_city'
        WHEN named = 0 THEN 'no_manager'
        ELSE 'reported'
    END AS disposition,
    coalesce(enriched.n, 0) AS enriched_rows,
    coalesce(detail.n, 0) AS detail_rows
FROM rewards
LEFT JOIN enriched USING (reward_id)
LEFT JOIN detail USING (reward_id)
LEFT JOIN scoped USING (reward_id)
