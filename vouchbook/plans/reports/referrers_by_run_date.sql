-- The numbered lines of the referrer report for the run dates 2024-03-13 and 2024-03-15.
-- uses: in_scope_detail
WITH acquisitions AS (
    SELECT unnest([DATE '2024-03-13', DATE '2024-03-15']) AS as_of, *
    FROM in_scope_detail
    WHERE billing_type = '有效拉新' AND COLUMNS('^referrer_|^manager_name') IS NOT NULL
)
SELECT
    as_of, referrer_city AS city, referrer_name, manager_name, referrer_created_at,
    count(DISTINCT invitee_id) FILTER (ordered_at >= date_trunc('month', as_of)) AS month_acquired,
    count(DISTINCT invitee_id) FILTER (ordered_at::DATE = as_of - 1) AS yd_acquired,
    count(DISTINCT invitee_id) AS lifetime_acquired,
    row_number() OVER (
        PARTITION BY as_of
        ORDER BY
            city, month_acquired DESC, referrer_id, referrer_name, manager_name, referrer_created_at
    ) AS row_no
FROM acquisitions
GROUP BY as_of, referrer_id, referrer_name, manager_name, referrer_city, referrer_created_at
HAVING month_acquired > 0
