SELECT order_date, count(DISTINCT order_id) AS order_count, CAST(sum(line_total) AS DECIMAL(38, 2)) AS total_revenue
FROM fct_order_item GROUP BY order_date
