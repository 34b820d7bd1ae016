-- The three manager figures for five periods.
-- uses: in_scope_detail
WITH periods (period_name, starts, ends) AS (
    VALUES
        ('yesterday', DATE '2024-03-14', DATE '2024-03-15'),
        ('last_7_days', DATE '2024-03-08', DATE '2024-03-15'),
        ('month_to_date', DATE '2024-03-01', DATE '2024-03-15'),
        ('quarter_to_date', DATE '2024-01-01', DATE '2024-03-15'),
        ('previous_month', DATE '2024-02-01', DATE '2024-03-01')
),
period_rows AS (
    SELECT
        period_name, manager_name, referrer_id,
        if(billing_type = '有效拉新', invitee_id, NULL) AS customer,
        count(DISTINCT customer) OVER (PARTITION BY period_name, manager_name, referrer_id) AS won
    FROM in_scope_detail
    JOIN periods ON ordered_at >= starts AND ordered_at < ends
    WHERE manager_name IS NOT NULL
)
SELECT
    period_name, manager_name,
    count(DISTINCT referrer_id) AS referrers,
    count(DISTINCT customer) AS acquired,
    count(DISTINCT referrer_id) FILTER (won > 3) AS active
FROM period_rows
GROUP BY period_name, manager_name
