-- Each manager's active referrers compared with those of the month before.
-- uses: in_scope_detail
WITH this_month AS (
    SELECT manager_name, referrer_id, date_trunc('month', ordered_at)::DATE AS order_month
    FROM in_scope_detail
    WHERE billing_type = '有效拉新'
        AND manager_name IS NOT NULL
        AND referrer_id IS NOT NULL
        AND ordered_at < DATE '2024-03-15'
    GROUP BY ALL
    HAVING count(DISTINCT invitee_id) > 3
),
month_before AS (
    SELECT * REPLACE ((order_month + INTERVAL 1 MONTH)::DATE AS order_month) FROM this_month
)
SELECT
    manager_name, order_month,
    count(this_month.referrer_id) AS active,
    count(*) FILTER (this_month.referrer_id = month_before.referrer_id) AS retained,
    active - retained AS gained,
    count(month_before.referrer_id) - retained AS lost,
    gained - lost AS net_change
FROM this_month
FULL JOIN month_before USING (manager_name, referrer_id, order_month)
WHERE order_month <= DATE '2024-03-01'
GROUP BY manager_name, order_month
