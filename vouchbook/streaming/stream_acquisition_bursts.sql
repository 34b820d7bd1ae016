-- A referrer's sessions, cut at pauses over 30 minutes, with more than three customers.
-- uses: live_rewards
WITH bookings AS (
    SELECT
        openid, invitee_openid, create_time,
        lag(create_time) OVER (PARTITION BY openid ORDER BY create_time) AS previous_time
    FROM live_rewards
    WHERE is_acquisition AND is_master AND openid IS NOT NULL AND create_time IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (create_time > previous_time + INTERVAL 30 MINUTE)
            OVER (PARTITION BY openid ORDER BY create_time) AS session_no
    FROM bookings
)
SELECT
    openid,
    min(create_time) AS started_at,
    max(create_time) AS ended_at,
    count(*) AS entries,
    count(DISTINCT invitee_openid) AS invitees
FROM numbered
GROUP BY openid, session_no
HAVING invitees > 3
