WITH mentions AS (
    SELECT order_id, status AS seen FROM shop_orders
    UNION SELECT order_id, old_status FROM order_status_history
    UNION SELECT order_id, new_status FROM order_status_history
), reached AS (
    SELECT order_id, bool_or(seen IN ('paid', 'shipped', 'delivered')) AS paid,
           bool_or(seen IN ('shipped', 'delivered')) AS shipped,
           bool_or(seen = 'delivered') AS delivered
    FROM mentions
    GROUP BY order_id
)
SELECT warehouse_id, date_trunc('month', created_at)::DATE AS order_month,
       count(*) AS order_count,
       count(*) FILTER (paid) AS reached_paid,
       count(*) FILTER (shipped) AS reached_shipped,
       count(*) FILTER (delivered) AS reached_delivered,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       count(*) FILTER (status = 'cancelled' AND paid) AS cancelled_after_payment
FROM shop_orders JOIN reached USING (order_id)
GROUP BY ALL
