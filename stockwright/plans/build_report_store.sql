WITH lines AS (
    SELECT order_id, count(*) AS line_count, sum(quantity) AS item_count,
           sum(quantity::DECIMAL(20, 0) * unit_price) AS line_amount
    FROM order_items GROUP BY order_id
), histories AS (
    SELECT order_id, count(*) AS history_rows,
           last(new_status ORDER BY changed_at, history_id) AS last_status
    FROM order_status_history GROUP BY order_id
)
SELECT order_id, created_at::DATE AS order_date, customer_id,
       coalesce(line_count, 0) AS line_count, coalesce(item_count, 0)::BIGINT AS item_count,
       coalesce(line_amount, 0)::DECIMAL(38, 2) AS line_amount,
       coalesce(history_rows, 0) AS history_rows, last_status
FROM shop_orders FULL JOIN lines USING (order_id) FULL JOIN histories USING (order_id)
