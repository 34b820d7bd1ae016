-- Referrers connected through shared customers or customers' phones.
-- uses: live_rewards, account_phones
WITH RECURSIVE claims AS (
    SELECT DISTINCT openid, unnest(['account ' || invitee_openid, 'phone ' || phone]) AS token
    FROM live_rewards
    LEFT JOIN account_phones ON account_id = invitee_openid
    WHERE is_acquisition AND openid IS NOT NULL AND invitee_openid IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT one.openid AS near, other.openid AS far
    FROM claims AS one
    JOIN claims AS other USING (token)
),
connected (referrer_id, smaller) AS (
    SELECT openid, openid FROM claims
    UNION
    SELECT far, smaller FROM connected JOIN neighbours ON near = referrer_id WHERE smaller < far
)
SELECT referrer_id, min(smaller) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM connected
GROUP BY referrer_id
