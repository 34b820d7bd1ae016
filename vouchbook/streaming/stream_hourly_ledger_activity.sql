-- Distinct changes by hour and type.
SELECT
    date_trunc('hour', changed_at) AS hour_start,
    change_type,
    count(*) AS changes,
    count(*) FILTER (
        change_type <> 'delete' AND (is_deleted = 0 AND status <> 'deleted') IS NOT TRUE
    ) AS not_live,
    count(*) FILTER (create_time::DATE < changed_at::DATE) AS backdated,
    min(create_time) AS oldest_entry_at
FROM (SELECT DISTINCT * FROM reward_changes)
GROUP BY hour_start, change_type
