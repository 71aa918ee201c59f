SELECT week_start, CAST(sum(line_total) AS DECIMAL(38, 2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM fct_order_item GROUP BY week_start
