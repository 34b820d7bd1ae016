-- Every manager's figures for every run date. Each row is copied to each period that holds it.
-- uses: in_scope_detail
WITH dated AS (
    SELECT
        manager_name, referrer_id,
        if(billing_type = '有效拉新', invitee_id, NULL) AS customer,
        ordered_at::DATE AS order_date
    FROM in_scope_detail
    WHERE manager_name IS NOT NULL AND ordered_at IS NOT NULL
),
period_rows AS (
    SELECT *, 'yd' AS span, order_date + 1 AS as_of
    FROM dated
    UNION ALL
    SELECT *, 'mtd', order_date + 1 + unnest(range(last_day(order_date) - order_date))::INT
    FROM dated
),
counted AS (
    SELECT
        *,
        count(DISTINCT customer) OVER (PARTITION BY as_of, span, manager_name, referrer_id) AS won
    FROM period_rows
)
SELECT
    as_of, manager_name,
    count(DISTINCT referrer_id) FILTER (span = 'yd') AS yd_referrers,
    count(DISTINCT referrer_id) FILTER (span = 'mtd') AS mtd_referrers,
    count(DISTINCT referrer_id) FILTER (span = 'yd' AND won > 3) AS yd_active,
    count(DISTINCT referrer_id) FILTER (span = 'mtd' AND won > 3) AS mtd_active,
    mtd_active - yd_active AS net_active,
    count(DISTINCT customer) FILTER (span = 'yd') AS yd_acquired,
    count(DISTINCT customer) FILTER (span = 'mtd') AS mtd_acquired
FROM counted
GROUP BY as_of, manager_name
