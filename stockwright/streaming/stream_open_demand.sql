WITH moves AS (
    SELECT order_id, coalesce(old_status IN ('pending', 'paid'), false) AS was_open,
           new_status IN ('pending', 'paid') AS is_open,
           new_status IN ('shipped', 'delivered') AS is_sent
    FROM order_status_history
)
SELECT product_id, warehouse_id,
       sum(if(is_open, quantity, 0))::BIGINT AS reserved_units,
       sum(if(was_open AND NOT is_sent, quantity, 0))::BIGINT AS released_units,
       sum(if(is_sent, quantity, 0))::BIGINT AS shipped_units,
       reserved_units - released_units - shipped_units AS open_units
FROM moves JOIN shop_orders USING (order_id) JOIN order_items USING (order_id)
WHERE was_open <> is_open
GROUP BY product_id, warehouse_id
