-- Each day's new customers as seen at the end of that day and as seen now.
-- uses: in_scope_detail
WITH early AS (
    SELECT *, ordered_at::DATE AS order_date
    FROM enriched_ledger
    WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL
    QUALIFY CASE
        WHEN order_id IN (SELECT order_num FROM override_orders) THEN row_number() OVER (
            PARTITION BY order_id, order_date
            ORDER BY
                ordered_at DESC, reward_id DESC, referrer_city NULLS FIRST, manager_name NULLS FIRST
        ) = 1
        ELSE count(*) OVER (PARTITION BY order_id ORDER BY order_date) = 1
            OR record_kind = '调整单' AND NOT regexp_matches(adjust_reason, '退租|租金退款|老用户')
    END
),
views AS (
    SELECT true AS is_early, order_date, manager_name, invitee_id, billing_type
    FROM early
    WHERE NOT EXISTS (SELECT 1 FROM city_rules WHERE is_excluded AND city_name = referrer_city)
    UNION ALL
    SELECT false, ordered_at::DATE, manager_name, invitee_id, billing_type
    FROM in_scope_detail
)
SELECT
    order_date, manager_name,
    count(DISTINCT invitee_id) FILTER (is_early) AS first_reported,
    count(DISTINCT invitee_id) FILTER (NOT is_early) AS still_counted,
    first_reported - still_counted AS withdrawn
FROM views
WHERE billing_type = '有效拉新' AND manager_name IS NOT NULL
GROUP BY order_date, manager_name
HAVING first_reported > 0
