-- Each referrer's unbroken runs of bookings under one manager and in one tier.
-- uses: live_rewards
WITH bookings AS (
    SELECT
        *,
        (biz_manager, channel_level) IS DISTINCT FROM lag((biz_manager, channel_level)) OVER (
            PARTITION BY openid ORDER BY create_time, reward_id
        ) AS starts_spell
    FROM live_rewards
    WHERE is_master AND COLUMNS('^openid|biz_manager|channel_level|create_time') IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (starts_spell) OVER (PARTITION BY openid ORDER BY create_time, reward_id)
            AS spell_no
    FROM bookings
)
SELECT
    openid, spell_no, biz_manager, channel_level,
    min(create_time) AS valid_from,
    lead(valid_from) OVER (PARTITION BY openid ORDER BY spell_no) AS valid_to,
    count(*) AS entries
FROM numbered
GROUP BY openid, spell_no, biz_manager, channel_level
