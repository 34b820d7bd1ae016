-- Acquisitions whose customer has the referrer's account or phone.
-- uses: live_rewards, account_phones
SELECT
    reward_id, openid, invitee_openid, reward,
    if(openid = invitee_openid, 'same_account', 'same_phone') AS evidence
FROM live_rewards
WHERE is_acquisition AND (
    openid = invitee_openid
    OR EXISTS (
        SELECT 1
        FROM account_phones AS own
        JOIN account_phones AS theirs USING (phone)
        WHERE own.account_id = openid AND theirs.account_id = invitee_openid
    )
)
