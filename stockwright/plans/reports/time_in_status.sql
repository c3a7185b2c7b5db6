WITH arrivals AS (
    SELECT * FROM order_status_history
    QUALIFY new_status IS DISTINCT FROM lag(new_status) OVER (
        PARTITION BY order_id ORDER BY changed_at, history_id)
), stays AS (
    SELECT warehouse_id, new_status AS status,
           (epoch_us(lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, history_id))
            - epoch_us(changed_at)) // 1000000 AS length
    FROM arrivals JOIN shop_orders USING (order_id)
), sorted AS (
    SELECT warehouse_id, status, count(*) AS n, list(length ORDER BY length) AS lengths
    FROM stays
    WHERE length IS NOT NULL
    GROUP BY ALL
)
SELECT warehouse_id, status, n AS stay_count, list_avg(lengths) AS mean_seconds,
       lengths[(n + 1) // 2] AS median_seconds, lengths[(9 * n + 9) // 10] AS p90_seconds,
       lengths[n] AS max_seconds
FROM sorted
