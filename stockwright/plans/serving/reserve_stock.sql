WITH RECURSIVE requests AS (
    SELECT DISTINCT request_id, product_id, warehouse_id, quantity,
           CASE WHEN product_id IS NULL OR warehouse_id IS NULL OR coalesce(quantity, 0) < 1
                THEN '22023'
                WHEN p.is_active IS NULL OR w.is_active IS NULL THEN 'P0002'
                WHEN NOT (p.is_active AND w.is_active) THEN 'JD002' END AS fault,
           coalesce(quantity_on_hand::BIGINT - quantity_reserved, 0) AS available
    FROM stock_requests
    LEFT JOIN products p USING (product_id)
    LEFT JOIN warehouses w USING (warehouse_id)
    LEFT JOIN inventory USING (product_id, warehouse_id)
    WHERE kind = 'reserve'
), queued AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY request_id) AS place
    FROM requests
    WHERE fault IS NULL
), served (product_id, warehouse_id, place, request_id, ok, left_over) AS (
    SELECT DISTINCT product_id, warehouse_id, 0::BIGINT, NULL::BIGINT, false, available FROM queued
    UNION ALL
    SELECT q.product_id, q.warehouse_id, q.place, q.request_id, quantity <= left_over,
           if(quantity <= left_over, left_over - quantity, left_over)
    FROM served s
    JOIN queued q
      ON q.product_id = s.product_id AND q.warehouse_id = s.warehouse_id AND q.place = s.place + 1
)
SELECT request_id, ok, if(ok, NULL, 'JD001') AS sqlstate, if(ok, left_over, NULL) AS remaining
FROM served
WHERE place > 0
UNION ALL
SELECT request_id, false, fault, NULL FROM requests WHERE fault IS NOT NULL
