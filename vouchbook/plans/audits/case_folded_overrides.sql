-- The hand-settled orders in lower case.
SELECT translate(order_num, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS order_num
FROM override_orders
