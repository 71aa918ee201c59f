SELECT i.week_start, CAST(sum(i.line_total) AS DECIMAL(38, 2)) AS total_revenue, count(DISTINCT i.order_id) AS order_count
FROM fct_order_item i JOIN dim_customer c ON i.customer_id = c.customer_id
WHERE c.has_valid_contact
GROUP BY i.week_start
