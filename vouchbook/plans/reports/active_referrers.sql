-- The referrers with more than three new customers under a manager, per period.
-- uses: in_scope_detail
WITH periods (period_name, starts) AS (
    VALUES ('yd', DATE '2024-03-14'), ('mtd', DATE '2024-03-01')
)
SELECT period_name, manager_name, referrer_id, count(DISTINCT invitee_id) AS acquired
FROM in_scope_detail
JOIN periods ON ordered_at >= starts AND ordered_at < DATE '2024-03-15'
WHERE billing_type = '有效拉新' AND manager_name IS NOT NULL AND referrer_id IS NOT NULL
GROUP BY period_name, manager_name, referrer_id
HAVING acquired > 3
