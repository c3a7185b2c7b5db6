SELECT order_id, row_number() OVER chronology AS step, history_id, old_status, new_status,
       changed_at::TIMESTAMP AS changed_at,
       (lead(changed_at) OVER chronology)::TIMESTAMP AS ended_at
FROM order_status_history
WINDOW chronology AS (PARTITION BY order_id ORDER BY changed_at, history_id)
