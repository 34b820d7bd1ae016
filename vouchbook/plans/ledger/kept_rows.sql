-- The enriched rows that reconciliation keeps, with all their columns.
-- uses: enriched_ledger
SELECT *
FROM enriched_ledger
WHERE order_id IS NOT NULL
QUALIFY CASE
    WHEN order_id IN (SELECT order_num FROM override_orders) THEN row_number() OVER (
        PARTITION BY order_id
        ORDER BY
            ordered_at DESC NULLS LAST, reward_id DESC,
            invitee_name NULLS FIRST, invitee_phone NULLS FIRST,
            referrer_name NULLS FIRST, referrer_phone NULLS FIRST,
            referrer_city NULLS FIRST, referrer_created_at NULLS FIRST,
            manager_name NULLS FIRST, cost_city
    ) = 1
    ELSE count(*) OVER (PARTITION BY order_id) = 1
        OR (record_kind = '调整单' AND NOT regexp_matches(adjust_reason, '退租|租金退款|老用户'))
END
