-- How four changes of the rules would move the managers' figures for 2024-03-15.
-- uses: in_scope_detail
WITH reworded AS (
    SELECT * REPLACE (
        if(
            regexp_matches(adjust_reasons, '租金已退|老客户|不再续用|归还|返还|终止|追回'),
            '退租',
            adjust_reasons
        ) AS adjust_reasons
    )
    FROM rewards
),
no_orders AS (FROM override_orders LIMIT 0),
no_city_rules AS (FROM city_rules LIMIT 0),
details AS (
    SELECT 'current' AS proposal, 3 AS threshold, * FROM in_scope_detail
    UNION ALL
    SELECT 'lower_threshold', 2, * FROM in_scope_detail
    UNION ALL
    SELECT 'more_keywords', 3, * FROM (WITH rewards AS (FROM reworded) FROM (${in_scope_detail}))
    UNION ALL
    SELECT 'no_overrides', 3, *
    FROM (WITH override_orders AS (FROM no_orders) FROM (${in_scope_detail}))
    UNION ALL
    SELECT 'no_exclusions', 3, *
    FROM (WITH city_rules AS (FROM no_city_rules) FROM (${in_scope_detail}))
),
marked AS (
    SELECT
        proposal, threshold, manager_name, referrer_id, referrer_city,
        ordered_at::DATE = DATE '2024-03-14' AS yd,
        ordered_at::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-14' AS mtd,
        if(billing_type = '有效拉新', invitee_id, NULL) AS customer,
        count(DISTINCT customer) FILTER (yd) OVER referrer AS yd_won,
        count(DISTINCT customer) FILTER (mtd) OVER referrer AS mtd_won,
        count(referrer_city) OVER (PARTITION BY proposal, manager_name, referrer_city) AS votes
    FROM details
    WHERE manager_name IS NOT NULL
    WINDOW referrer AS (PARTITION BY proposal, manager_name, referrer_id)
),
figures AS (
    SELECT
        proposal, manager_name,
        coalesce(first(referrer_city ORDER BY votes DESC, referrer_city), '未知') AS city,
        count(DISTINCT referrer_id) FILTER (yd) AS yd_referrers,
        count(DISTINCT referrer_id) FILTER (mtd) AS mtd_referrers,
        count(DISTINCT referrer_id) FILTER (yd_won > threshold) AS yd_active,
        count(DISTINCT referrer_id) FILTER (mtd_won > threshold) AS mtd_active,
        mtd_active - yd_active AS net_active,
        count(DISTINCT customer) FILTER (yd) AS yd_acquired,
        count(DISTINCT customer) FILTER (mtd) AS mtd_acquired
    FROM marked
    GROUP BY proposal, manager_name
),
sides AS (
    SELECT 1 AS sign, * FROM figures WHERE proposal <> 'current'
    UNION ALL
    SELECT -1, * REPLACE (
        unnest(['more_keywords', 'no_overrides', 'no_exclusions', 'lower_threshold']) AS proposal
    )
    FROM figures
    WHERE figures.proposal = 'current'
),
changes AS (
    SELECT
        proposal, manager_name,
        max(city) FILTER (sign < 0) AS city_before,
        max(city) FILTER (sign > 0) AS city_after,
        sum(sign * COLUMNS('^((yd|mtd|net)_.*)'))::BIGINT AS "\1_change"
    FROM sides
    GROUP BY proposal, manager_name
)
FROM changes
EXCEPT ALL
FROM changes WHERE city_before = city_after AND COLUMNS('_change$') = 0
