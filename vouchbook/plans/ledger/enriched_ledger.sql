-- Live entries with their people and cities, one row per combination of matches.
-- uses: decoded_entries
WITH signups AS (
    SELECT openid AS referrer_id, city_name AS referrer_city, create_time AS referrer_created_at
    FROM referrers
    LEFT JOIN cities ON id = city_id
),
cost_cities AS (
    SELECT id AS reward_city_id, coalesce(charge_to, city_name) AS charged_city
    FROM cities
    LEFT JOIN city_rules USING (city_name)
)
SELECT
    order_id, referrer_id, invitee_id, invitee_name, invitee_phone, referrer_name, referrer_phone,
    referrer_city, referrer_created_at, manager_id, manager_name,
    coalesce(charged_city, '') AS cost_city,
    order_amount, reward_amount, ordered_at, order_type, billing_type, channel_tier, record_kind,
    status, adjust_reason, reward_id
FROM decoded_entries
LEFT JOIN users AS invitee (invitee_id, invitee_name, invitee_phone) USING (invitee_id)
LEFT JOIN users AS referrer (referrer_id, referrer_name, referrer_phone) USING (referrer_id)
LEFT JOIN signups USING (referrer_id)
LEFT JOIN users AS manager (manager_id, manager_name) USING (manager_id)
LEFT JOIN cost_cities USING (reward_city_id)
