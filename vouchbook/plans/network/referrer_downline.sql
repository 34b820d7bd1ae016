-- The accounts below each sponsor.
-- uses: uplines
SELECT
    ancestor AS referrer_id,
    count(*) FILTER (steps = 1) AS direct,
    count(*) AS downline,
    max(steps) AS depth
FROM uplines
WHERE steps > 0
GROUP BY ancestor
