-- Each manager's most frequent home city of referrers, and the votes behind it.
-- uses: in_scope_detail
WITH ballots AS (
    SELECT
        manager_name, referrer_city,
        count(referrer_city) AS votes,
        votes > 0 AND votes = max(votes) OVER (PARTITION BY manager_name) AS leads
    FROM in_scope_detail
    WHERE manager_name IS NOT NULL
    GROUP BY manager_name, referrer_city
)
SELECT
    manager_name,
    coalesce(min(referrer_city) FILTER (leads), '未知') AS city,
    max(votes) AS city_votes,
    sum(votes)::BIGINT AS all_votes,
    count(*) FILTER (leads) AS leading_cities
FROM ballots
GROUP BY manager_name
