-- Each dated referrer's earliest sign-up and the size of that month's cohort.
SELECT
    openid AS referrer_id,
    min(create_time)::DATE AS signed_up_on,
    date_trunc('month', signed_up_on)::DATE AS cohort_month,
    count(*) OVER (PARTITION BY cohort_month) AS cohort_size
FROM referrers
WHERE openid IS NOT NULL AND create_time IS NOT NULL
GROUP BY openid
