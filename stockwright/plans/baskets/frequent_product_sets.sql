WITH members AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('paid', 'shipped', 'delivered')
), twos AS (
    SELECT order_id, [s.product_id, m.product_id] AS ids, count(*) OVER (PARTITION BY ids) AS n
    FROM members s JOIN members m USING (order_id)
    WHERE m.product_id > s.product_id
    QUALIFY n >= 10
), threes (order_id, ids, n) AS (
    SELECT order_id, list_append(ids, product_id), count(*) OVER (PARTITION BY ids, product_id) AS c
    FROM twos JOIN members USING (order_id)
    WHERE product_id > ids[2]
    QUALIFY c >= 10
), fours (order_id, ids, n) AS (
    SELECT order_id, list_append(ids, product_id), count(*) OVER (PARTITION BY ids, product_id) AS c
    FROM threes JOIN members USING (order_id)
    WHERE product_id > ids[3]
    QUALIFY c >= 10
)
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size,
       n AS order_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
