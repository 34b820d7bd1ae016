-- Entries and rewards by home city and cost city.
-- uses: kept_rows
SELECT
    coalesce(charge_to, referrer_city, '') AS home_city,
    cost_city,
    count(*) AS entries,
    count(DISTINCT referrer_id) AS referrers,
    coalesce(sum(reward_amount), 0)::DECIMAL(32, 2) AS reward_total,
    entries / sum(entries) OVER (PARTITION BY cost_city) AS entry_share,
    home_city <> '' AND cost_city <> '' AND home_city <> cost_city AS is_cross_city
FROM kept_rows
LEFT JOIN city_rules ON city_name = referrer_city
GROUP BY home_city, cost_city
