-- Each referrer's reconciled rewards per month.
-- uses: kept_entries
SELECT
    referrer_id,
    date_trunc('month', ordered_at)::DATE AS statement_month,
    count(*) AS entries,
    coalesce(sum(reward_amount) FILTER (billing_type = '有效拉新'), 0)::DECIMAL(32, 2)
        AS acquisition_reward,
    coalesce(sum(reward_amount) FILTER (billing_type = '续租'), 0)::DECIMAL(32, 2)
        AS renewal_reward,
    (coalesce(sum(reward_amount), 0) - acquisition_reward - renewal_reward)::DECIMAL(32, 2)
        AS other_reward,
    coalesce(sum(reward_amount), 0)::DECIMAL(32, 2) AS month_reward,
    sum(month_reward) OVER (PARTITION BY referrer_id ORDER BY statement_month)::DECIMAL(32, 2)
        AS running_reward
FROM kept_entries
WHERE referrer_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY referrer_id, statement_month
