WITH placed AS (
    SELECT order_id, min(changed_at)::TIMESTAMP AS pending_since,
           pending_since + INTERVAL 24 HOUR AS deadline
    FROM order_status_history
    WHERE old_status IS NULL AND new_status = 'pending'
    GROUP BY order_id
), followed AS (
    SELECT *, (SELECT min(changed_at)::TIMESTAMP
               FROM order_status_history h
               WHERE h.order_id = placed.order_id
                 AND new_status <> 'pending'
                 AND changed_at::TIMESTAMP >= pending_since) AS resolved_at
    FROM placed
)
SELECT * FROM followed
WHERE deadline < (SELECT max(changed_at)::TIMESTAMP FROM order_status_history)
  AND (resolved_at IS NULL OR resolved_at > deadline)
