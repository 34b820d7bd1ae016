-- Each renewal with the customer's latest first order up to then.
-- uses: kept_entries
SELECT
    renewal.reward_id, renewal.invitee_id, renewal.referrer_id, renewal.ordered_at,
    origin.reward_id AS origin_reward_id,
    origin.referrer_id AS origin_referrer_id,
    origin.ordered_at AS origin_at,
    CASE
        WHEN origin.reward_id IS NULL THEN 'no_origin'
        WHEN origin.referrer_id IS NULL OR renewal.referrer_id IS NULL THEN 'unknown'
        WHEN origin.referrer_id = renewal.referrer_id THEN 'same_referrer'
        ELSE 'other_referrer'
    END AS verdict
FROM kept_entries AS renewal
LEFT JOIN (FROM kept_entries WHERE billing_type IN ('有效拉新', '特殊补单-首单')) AS origin
    ON origin.invitee_id = renewal.invitee_id AND origin.ordered_at <= renewal.ordered_at
WHERE renewal.billing_type = '续租'
    AND renewal.invitee_id IS NOT NULL
    AND renewal.ordered_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY renewal.reward_id ORDER BY origin.ordered_at DESC, origin.reward_id DESC
) = 1
