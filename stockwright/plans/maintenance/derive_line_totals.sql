WITH totals AS (SELECT *, quantity * unit_price::DECIMAL(28, 2) AS total FROM order_items)
SELECT order_item_id, order_id,
       CASE WHEN abs(total) < 10000000000 THEN total::DECIMAL(12, 2) END AS line_total,
       CASE WHEN abs(total) >= 10000000000 THEN '22003' END AS sqlstate
FROM totals
