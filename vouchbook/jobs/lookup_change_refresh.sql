-- The detail reconciled afresh after all five feeds. A lookup row stays unless a later change
-- other than an insert names its key.
-- uses: ledger_change_merge
WITH changed_users AS (
    FROM users
    ANTI JOIN (FROM user_changes WHERE change_type <> 'insert') USING (openid)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at)
    FROM (SELECT DISTINCT * FROM user_changes) AS own
    WHERE change_type <> 'delete' AND NOT EXISTS (
        FROM user_changes
        WHERE openid = own.openid AND change_id > own.change_id AND change_type <> 'insert'
    )
),
changed_referrers AS (
    FROM referrers
    ANTI JOIN (FROM referrer_changes WHERE change_type <> 'insert') USING (openid)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at)
    FROM (SELECT DISTINCT * FROM referrer_changes) AS own
    WHERE change_type <> 'delete' AND NOT EXISTS (
        FROM referrer_changes
        WHERE openid = own.openid AND change_id > own.change_id AND change_type <> 'insert'
    )
),
changed_cities AS (
    FROM cities
    ANTI JOIN (FROM city_changes WHERE change_type <> 'insert') USING (id)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at)
    FROM (SELECT DISTINCT * FROM city_changes) AS own
    WHERE change_type <> 'delete' AND NOT EXISTS (
        FROM city_changes
        WHERE id = own.id AND change_id > own.change_id AND change_type <> 'insert'
    )
),
changed_override_orders AS (
    FROM override_orders
    ANTI JOIN (FROM override_changes WHERE change_type <> 'insert') USING (order_num)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at)
    FROM (SELECT DISTINCT * FROM override_changes) AS own
    WHERE change_type <> 'delete' AND NOT EXISTS (
        FROM override_changes
        WHERE order_num = own.order_num AND change_id > own.change_id AND change_type <> 'insert'
    )
)
SELECT * EXCLUDE (order_type, adjust_reason)
FROM (
    WITH
        rewards AS (FROM ledger_change_merge),
        users AS (FROM changed_users),
        referrers AS (FROM changed_referrers),
        cities AS (FROM changed_cities),
        override_orders AS (FROM changed_override_orders)
    SELECT * FROM (${kept_rows})
)
