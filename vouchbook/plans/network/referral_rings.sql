-- The accounts that can reach one another along links.
-- uses: referral_links
WITH RECURSIVE reaches (src, dst) AS (
    SELECT src, dst FROM referral_links
    UNION
    SELECT reaches.src, onward.dst
    FROM reaches
    JOIN referral_links AS onward ON onward.src = reaches.dst
),
members AS (
    SELECT src AS account_id, min(dst) AS ring_id, count(*) AS ring_size
    FROM (SELECT src, dst FROM reaches INTERSECT SELECT dst, src FROM reaches)
    GROUP BY src
),
earned AS (
    SELECT giver.ring_id, coalesce(sum(reward), 0)::BIGINT AS ring_reward
    FROM referral_links
    JOIN members AS giver ON giver.account_id = src
    JOIN members AS taker ON taker.account_id = dst AND taker.ring_id = giver.ring_id
    GROUP BY giver.ring_id
)
SELECT account_id, ring_id, ring_size, ring_reward
FROM members
JOIN earned USING (ring_id)
