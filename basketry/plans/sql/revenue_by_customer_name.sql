SELECT c.customer_name, CAST(sum(i.line_total) AS DECIMAL(38, 2)) AS total_revenue,
       count(DISTINCT i.order_id) AS order_count, count(DISTINCT i.customer_id) AS customer_count
FROM fct_order_item i LEFT JOIN dim_customer c ON i.customer_id = c.customer_id
GROUP BY c.customer_name
