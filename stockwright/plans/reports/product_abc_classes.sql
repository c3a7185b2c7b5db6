WITH earned AS (
    SELECT product_id, sum(quantity * unit_price::DECIMAL(28, 2)) AS revenue
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('paid', 'shipped', 'delivered')
    GROUP BY product_id
), revenues AS (
    SELECT product_id, coalesce(revenue, 0) AS revenue
    FROM products LEFT JOIN earned USING (product_id)
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank,
           sum(revenue) OVER best - revenue AS ahead,
           sum(greatest(revenue, 0)) OVER () AS total
    FROM revenues
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank,
       CASE WHEN revenue > 0 THEN (ahead + revenue)::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN ahead * 100 < total * 80 THEN 'A'
            WHEN ahead * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
