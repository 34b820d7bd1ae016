-- Referrers with a win in the 60 days before 2024-02-14, and whether 30 days without one followed.
-- uses: live_rewards
SELECT
    openid,
    count(*) FILTER (create_time::DATE BETWEEN '2023-12-16' AND '2024-02-13') AS recent_wins,
    count(*) FILTER (create_time::DATE BETWEEN '2024-02-14' AND '2024-03-14') = 0 AS lapsed
FROM live_rewards
WHERE is_acquisition AND is_master AND openid IS NOT NULL
GROUP BY openid
HAVING recent_wins > 0
