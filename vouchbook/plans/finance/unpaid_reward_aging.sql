-- Reconciled rewards that are not paid yet, by status and age.
-- uses: kept_entries
SELECT
    status,
    CASE
        WHEN ordered_at IS NULL THEN 'undated'
        WHEN ordered_at >= DATE '2024-03-16' THEN 'dated ahead'
        WHEN ordered_at >= DATE '2024-03-15' - 30 THEN 'up to 30 days'
        WHEN ordered_at >= DATE '2024-03-15' - 60 THEN 'up to 60 days'
        WHEN ordered_at >= DATE '2024-03-15' - 90 THEN 'up to 90 days'
        ELSE 'older'
    END AS age,
    count(*) AS entries,
    count(DISTINCT referrer_id) AS referrers,
    sum(reward_amount)::DECIMAL(32, 2) AS reward_total
FROM kept_entries
WHERE status <> 'paid' AND reward_amount > 0
GROUP BY ALL
