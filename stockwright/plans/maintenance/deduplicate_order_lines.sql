SELECT order_id, product_id, order_item_id, quantity, unit_price,
       count(*) OVER twins - 1 AS removed_lines
FROM order_items
WINDOW twins AS (PARTITION BY order_id, product_id)
QUALIFY order_item_id = min(order_item_id) OVER twins
