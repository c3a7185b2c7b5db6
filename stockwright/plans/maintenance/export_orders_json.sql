WITH units AS (SELECT order_id, sum(quantity)::BIGINT AS units FROM order_items GROUP BY order_id)
SELECT order_id,
       json_object('customerId', customer_id, 'orderId', order_id, 'status', status,
                   'totalAmount', total_amount::VARCHAR, 'itemCount', coalesce(units, 0),
                   'createdAt', strftime(created_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%gZ')
       )::VARCHAR AS document
FROM shop_orders LEFT JOIN units USING (order_id)
