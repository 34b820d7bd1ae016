-- When each referrer won a fourth customer under a manager in a month.
-- uses: live_rewards
WITH invitees AS (
    SELECT
        date_trunc('month', create_time)::DATE AS order_month, biz_manager, openid, invitee_openid,
        min(create_time) AS first_at
    FROM live_rewards
    WHERE is_acquisition AND is_master AND COLUMNS('openid|biz_manager|create_time') IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_month, biz_manager, openid,
    list(first_at ORDER BY first_at)[4] AS active_at,
    count(*) AS acquired
FROM invitees
GROUP BY ALL
HAVING acquired > 3
