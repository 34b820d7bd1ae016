-- Up to twenty new-customer orders per manager, drawn by a hash of the run date and order.
-- uses: in_scope_detail
SELECT
    manager_name,
    row_number() OVER (
        PARTITION BY manager_name ORDER BY sha256('20240315:' || order_id), order_id
    )::INT AS draw_no,
    order_id,
    count(*) OVER (PARTITION BY manager_name) AS population,
    population / least(population, 20) AS weight
FROM in_scope_detail
WHERE billing_type = '有效拉新' AND manager_name IS NOT NULL
GROUP BY manager_name, order_id
QUALIFY draw_no <= 20
