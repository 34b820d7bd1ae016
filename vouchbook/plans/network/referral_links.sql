-- One link per live acquisition between two different accounts.
-- uses: live_rewards
SELECT openid AS src, invitee_openid AS dst, create_time, reward_id, reward
FROM live_rewards
WHERE is_acquisition AND openid <> invitee_openid
