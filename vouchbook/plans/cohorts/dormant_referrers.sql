-- Once-active referrers who have won no customer for 30 days.
-- uses: in_scope_detail
WITH wins AS (
    SELECT
        *,
        date_trunc('month', ordered_at) AS order_month,
        count(DISTINCT invitee_id) OVER (PARTITION BY referrer_id, manager_name, order_month) AS won
    FROM in_scope_detail
    WHERE billing_type = '有效拉新'
        AND referrer_id IS NOT NULL
        AND invitee_id IS NOT NULL
        AND ordered_at < DATE '2024-03-15'
)
SELECT
    referrer_id,
    any_value(wins.manager_name ORDER BY ordered_at DESC, wins.manager_name) AS manager_name,
    max(ordered_at) AS last_acquired_at,
    (DATE '2024-03-15' - last_acquired_at::DATE)::INT AS idle_days,
    count(DISTINCT order_month) FILTER (won > 3 AND wins.manager_name IS NOT NULL) AS active_months,
    count(DISTINCT invitee_id) AS lifetime_acquired
FROM wins
GROUP BY referrer_id
HAVING active_months > 0 AND last_acquired_at < DATE '2024-02-14'
