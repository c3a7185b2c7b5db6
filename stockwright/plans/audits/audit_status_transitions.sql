SELECT history_id, order_id, old_status, new_status,
       lag(new_status) OVER (
           PARTITION BY order_id ORDER BY changed_at, history_id) AS expected_status,
       old_status IS DISTINCT FROM expected_status AS broken_chain,
       CASE WHEN old_status IS NULL THEN false
            WHEN old_status = 'pending' THEN new_status NOT IN ('paid', 'cancelled')
            WHEN old_status = 'paid' THEN new_status NOT IN ('shipped', 'cancelled')
            WHEN old_status = 'shipped' THEN new_status <> 'delivered'
            ELSE true END AS illegal
FROM order_status_history
QUALIFY broken_chain OR illegal
