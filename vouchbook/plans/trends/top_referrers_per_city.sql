-- Each city's monthly top ten referrers, with their place in the month before.
-- uses: in_scope_detail
WITH places AS (
    SELECT
        referrer_city AS city,
        date_trunc('month', ordered_at)::DATE AS order_month,
        row_number() OVER (
            PARTITION BY city, order_month ORDER BY count(DISTINCT invitee_id) DESC, referrer_id
        ) AS place,
        referrer_id,
        count(DISTINCT invitee_id) AS acquired
    FROM in_scope_detail
    WHERE billing_type = '有效拉新'
        AND COLUMNS('referrer_id|invitee_id|referrer_city|ordered_at') IS NOT NULL
    GROUP BY city, order_month, referrer_id
)
SELECT places.*, earlier.place AS previous_place
FROM places
LEFT JOIN places AS earlier
    ON earlier.city = places.city
    AND earlier.referrer_id = places.referrer_id
    AND earlier.order_month + INTERVAL 1 MONTH = places.order_month
WHERE places.place <= 10
