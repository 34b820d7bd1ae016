-- The share of each month's sign-ups who win a customer in that and each later month.
-- uses: kept_rows, signup_cohorts
SELECT
    cohort_month,
    date_diff('month', cohort_month, ordered_at::DATE)::INT AS months_since,
    cohort_size,
    count(DISTINCT referrer_id) AS producing,
    producing / cohort_size AS retention
FROM kept_rows
JOIN signup_cohorts USING (referrer_id)
WHERE billing_type = '有效拉新' AND ordered_at >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
