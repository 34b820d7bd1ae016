-- Distinct new customers per home city over the trailing day, week and 30 days.
-- uses: in_scope_detail
WITH seen AS (
    SELECT coalesce(referrer_city, '未知') AS city, ordered_at::DATE AS seen_on, invitee_id
    FROM in_scope_detail
    WHERE billing_type = '有效拉新' AND invitee_id IS NOT NULL AND ordered_at IS NOT NULL
)
SELECT
    city, order_date,
    count(DISTINCT invitee_id) FILTER (seen_on = order_date) AS acquired_1d,
    count(DISTINCT invitee_id) FILTER (seen_on >= order_date - 6) AS acquired_7d,
    count(DISTINCT invitee_id) AS acquired_30d
FROM (SELECT DISTINCT city, seen_on AS order_date FROM seen)
JOIN seen USING (city)
WHERE seen_on BETWEEN order_date - 29 AND order_date
GROUP BY city, order_date
