WITH steps AS (
    SELECT *, new_status IN ('pending', 'paid') AS is_open,
           lag(is_open, 1, false) OVER (
               PARTITION BY order_id ORDER BY changed_at, history_id) AS was_open
    FROM order_status_history
), entries AS (
    SELECT history_id, product_id, warehouse_id, changed_at::TIMESTAMP AS changed_at,
           CASE WHEN is_open THEN 'reserve'
                WHEN new_status IN ('shipped', 'delivered') THEN 'ship'
                ELSE 'release' END AS movement,
           sum(quantity)::BIGINT AS units
    FROM steps JOIN shop_orders USING (order_id) JOIN order_items USING (order_id)
    WHERE is_open <> was_open
    GROUP BY ALL
)
SELECT *, (sum(if(movement = 'reserve', units, -units)) OVER ledger)::BIGINT AS reserved_balance,
       (sum(if(movement = 'ship', units, 0)) OVER ledger)::BIGINT AS shipped_to_date
FROM entries
WINDOW ledger AS (PARTITION BY product_id, warehouse_id ORDER BY changed_at, history_id)
