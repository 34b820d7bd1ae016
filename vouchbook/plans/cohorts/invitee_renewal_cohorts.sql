-- Renewals by the month in which the customer was won.
-- uses: kept_entries
WITH customers AS (
    SELECT
        invitee_id,
        min(ordered_at) AS won_at,
        date_trunc('month', won_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM kept_entries
    WHERE billing_type = '有效拉新' AND invitee_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY invitee_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, ordered_at::DATE)::INT AS months_since,
    cohort_size,
    count(DISTINCT invitee_id) AS renewing,
    coalesce(sum(order_amount), 0)::DECIMAL(32, 2) AS renewal_total,
    sum(renewal_total) OVER (PARTITION BY cohort_month ORDER BY months_since)::DOUBLE / cohort_size
        AS value_per_invitee
FROM kept_entries
JOIN customers USING (invitee_id)
WHERE billing_type = '续租' AND ordered_at >= won_at
GROUP BY cohort_month, months_since, cohort_size
