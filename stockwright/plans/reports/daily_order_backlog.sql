WITH spans AS (
    SELECT warehouse_id, total_amount, new_status, changed_at::DATE AS first_day,
           lead(changed_at::DATE, 1, DATE '9999-12-31') OVER (
               PARTITION BY order_id ORDER BY changed_at, history_id) AS next_day
    FROM order_status_history JOIN shop_orders USING (order_id)
    QUALIFY new_status IN ('pending', 'paid')
), calendar AS (
    SELECT warehouse_id,
           unnest(generate_series(DATE '2024-01-01', DATE '2026-09-23', INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM warehouses
)
SELECT c.warehouse_id, backlog_date,
       count(*) FILTER (new_status = 'pending') AS pending_orders,
       count(*) FILTER (new_status = 'paid') AS paid_orders,
       coalesce(sum(total_amount), 0) AS open_amount
FROM calendar c
LEFT JOIN spans s
       ON s.warehouse_id = c.warehouse_id AND backlog_date >= first_day AND backlog_date < next_day
GROUP BY ALL
