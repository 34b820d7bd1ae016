-- Every manager name on the roster or in the reconciled detail.
-- uses: kept_rows
WITH names AS (
    SELECT
        manager_name,
        count(listed) > 0 AS on_roster,
        count(reward_id) AS detail_rows,
        count(DISTINCT manager_id) AS accounts,
        max(ordered_at) AS last_ordered_at
    FROM (SELECT * FROM kept_rows UNION ALL BY NAME SELECT *, true AS listed FROM manager_roster)
    WHERE manager_name IS NOT NULL
    GROUP BY manager_name
)
SELECT
    *,
    CASE WHEN NOT on_roster THEN min(manager_name) FILTER (on_roster) OVER (
        PARTITION BY translate(
            trim(manager_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )
    ) END AS near_roster_name
FROM names
