-- The ledger after all changes: per entry, the change with the highest id decides.
WITH deciding AS (
    SELECT *
    FROM reward_changes
    QUALIFY row_number() OVER (PARTITION BY reward_id ORDER BY change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id
FROM rewards
ANTI JOIN deciding USING (reward_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_type, changed_at), change_id AS last_change_id
FROM deciding
WHERE change_type <> 'delete'
