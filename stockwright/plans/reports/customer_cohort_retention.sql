WITH purchases AS (
    SELECT customer_id, total_amount, date_trunc('month', created_at)::DATE AS order_month,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM shop_orders
    WHERE status IN ('paid', 'shipped', 'delivered')
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(total_amount) AS revenue
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
