-- Every version of every entry. A state is the whole row, or null after a deletion.
WITH states AS (
    SELECT
        *,
        CASE WHEN change_type IS DISTINCT FROM 'delete' THEN (
            order_num, openid, invitee_openid, biz_manager, reward_city_id, order_amount, reward,
            create_time, order_type, channel_level, record_type, status, adjust_reasons, is_deleted
        ) END AS state
    FROM (FROM rewards UNION ALL BY NAME SELECT DISTINCT * FROM reward_changes)
),
remaining AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY reward_id ORDER BY change_id NULLS FIRST
    )
)
SELECT
    reward_id,
    count(state) OVER in_order AS version_no,
    change_id,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    lead(changed_at) OVER in_order IS NULL AS is_current,
    order_num, biz_manager, reward, status, is_deleted
FROM remaining
WINDOW in_order AS (PARTITION BY reward_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
