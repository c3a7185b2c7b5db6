WITH texts AS (
    SELECT created_at::DATE AS order_date,
           concat_ws('|', order_id, customer_id, warehouse_id, status,
                     (total_amount * 100)::BIGINT, epoch_us(created_at)) AS line
    FROM shop_orders
)
SELECT order_date, count(*) AS order_count,
       sum(('0x' || left(sha256(line), 15))::BIGINT)::DECIMAL(38, 0) AS checksum
FROM texts
GROUP BY order_date
