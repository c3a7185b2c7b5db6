WITH members AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('paid', 'shipped', 'delivered')
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM members
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS a_orders, b.orders AS b_orders, pair_orders / a_orders AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM members) / (a_orders * b_orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a_orders, b_orders
HAVING pair_orders >= 3
