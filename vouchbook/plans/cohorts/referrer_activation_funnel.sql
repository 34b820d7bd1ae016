-- Per sign-up month, how many referrers start and become active.
-- uses: kept_rows, signup_cohorts
WITH months AS (
    SELECT referrer_id, manager_name, count(DISTINCT invitee_id) AS won, min(ordered_at) AS first_at
    FROM kept_rows
    WHERE billing_type = '有效拉新' AND invitee_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY referrer_id, manager_name, date_trunc('month', ordered_at)
),
starters AS (
    SELECT
        referrer_id,
        min(first_at)::DATE AS started_on,
        bool_or(won > 3 AND manager_name IS NOT NULL) AS was_active
    FROM months
    GROUP BY referrer_id
)
SELECT
    cohort_month,
    count(*) AS signed_up,
    count(started_on) AS started,
    count(*) FILTER (was_active) AS activated,
    median(started_on - signed_up_on) AS median_days_to_start
FROM signup_cohorts
LEFT JOIN starters USING (referrer_id)
GROUP BY cohort_month
