-- Repeated lookup keys, the entries that reach them and the lone entries that they remove.
-- uses: kept_rows
WITH keys (source_table, lookup_key, copies, variants) AS (
    SELECT 'users', openid, count(*), count(DISTINCT (nick_name, phone_num))
    FROM users GROUP BY openid
    UNION ALL
    SELECT 'referrers', openid, count(*), count(DISTINCT (city_id, create_time))
    FROM referrers GROUP BY openid
    UNION ALL
    SELECT 'cities', id::VARCHAR, count(*), count(DISTINCT (id, city_name))
    FROM cities GROUP BY id
),
reached (source_table, lookup_key, reward_id) AS (
    SELECT 'users', unnest([openid, invitee_openid, biz_manager]), reward_id FROM live_rewards
    UNION
    SELECT 'referrers', openid, reward_id FROM live_rewards
    UNION
    SELECT 'cities', reward_city_id::VARCHAR, reward_id FROM live_rewards
    UNION
    SELECT 'cities', city_id::VARCHAR, reward_id FROM live_rewards JOIN referrers USING (openid)
),
lost AS (
    SELECT min(reward_id) AS lost_id
    FROM live_rewards
    WHERE order_num IS NOT NULL
    GROUP BY order_num
    HAVING count(*) = 1
    EXCEPT
    SELECT reward_id FROM kept_rows
)
SELECT
    source_table, lookup_key, copies, variants,
    count(reward_id) AS ledger_rows,
    count(lost_id) AS lost_orders
FROM keys
LEFT JOIN reached USING (source_table, lookup_key)
LEFT JOIN lost ON lost_id = reward_id
WHERE copies > 1 AND lookup_key IS NOT NULL
GROUP BY ALL
