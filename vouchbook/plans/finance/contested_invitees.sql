-- Customers whom several referrers claim as new.
-- uses: kept_entries
WITH claimed AS (
    SELECT
        *,
        first_value(referrer_id) OVER in_order AS first_claimant,
        last_value(referrer_id) OVER in_order AS last_claimant
    FROM kept_entries
    WHERE billing_type = '有效拉新' AND COLUMNS('invitee_id|referrer_id|ordered_at') IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY invitee_id ORDER BY ordered_at, reward_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT
    invitee_id,
    count(*) AS claims,
    count(DISTINCT referrer_id) AS claimants,
    first_claimant AS first_referrer_id,
    min(ordered_at) AS first_at,
    last_claimant AS last_referrer_id,
    max(ordered_at) AS last_at,
    coalesce(sum(reward_amount) FILTER (referrer_id <> first_claimant), 0)::DECIMAL(32, 2)
        AS contested_reward
FROM claimed
GROUP BY invitee_id, first_claimant, last_claimant
HAVING claimants > 1
