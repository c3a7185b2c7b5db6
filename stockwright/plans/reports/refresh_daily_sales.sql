WITH requested AS (
    SELECT order_id, arg_max(new_status, request_id) AS new_status
    FROM status_requests
    WHERE new_status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
    GROUP BY order_id
), lines AS (
    SELECT created_at::DATE AS sales_date, product_id, quantity,
           quantity * unit_price::DECIMAL(28, 2) AS amount,
           status IN ('paid', 'shipped', 'delivered') AS was_sold,
           coalesce(new_status, status) IN ('paid', 'shipped', 'delivered') AS is_sold
    FROM shop_orders JOIN order_items USING (order_id) LEFT JOIN requested USING (order_id)
), compared AS (
    SELECT sales_date, product_id,
           (sum(quantity) FILTER (was_sold))::BIGINT AS old_units,
           sum(amount) FILTER (was_sold) AS old_revenue,
           (sum(quantity) FILTER (is_sold))::BIGINT AS new_units,
           sum(amount) FILTER (is_sold) AS new_revenue
    FROM lines
    GROUP BY ALL
)
SELECT sales_date, product_id,
       CASE WHEN old_units IS NULL THEN 'inserted'
            WHEN new_units IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       old_units, old_revenue, new_units, new_revenue
FROM compared
WHERE old_units IS DISTINCT FROM new_units OR old_revenue IS DISTINCT FROM new_revenue
