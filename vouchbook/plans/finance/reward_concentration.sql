-- How unevenly each home city's rewards are spread over its referrers.
-- uses: kept_rows
WITH earnings AS (
    SELECT
        referrer_city AS city,
        sum(reward_amount) AS earned,
        row_number() OVER (PARTITION BY city ORDER BY earned) AS i,
        count(*) OVER (PARTITION BY city) AS n
    FROM kept_rows
    WHERE referrer_id IS NOT NULL AND referrer_city IS NOT NULL
    GROUP BY referrer_city, referrer_id
    HAVING earned > 0
)
SELECT
    city,
    count(*) AS earners,
    sum(earned)::DECIMAL(32, 2) AS reward_total,
    max(earned)::DOUBLE / reward_total AS top_share,
    (sum(earned) FILTER (i > n - ceil(n / 10)))::DOUBLE / reward_total AS top_tenth_share,
    sum((2 * i - n - 1) * earned)::DOUBLE / (earners * reward_total) AS gini
FROM earnings
GROUP BY city
