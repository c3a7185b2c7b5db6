SELECT product_id, warehouse_id, count(DISTINCT request_id) AS request_estimate,
       (sum(request_estimate) OVER ())::BIGINT AS total_requests
FROM stock_requests
WHERE kind IN ('check', 'reserve') AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
GROUP BY product_id, warehouse_id
QUALIFY request_estimate * 500 >= total_requests
