SELECT product_id, sum(quantity)::BIGINT AS total_quantity, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM fct_order_item GROUP BY product_id
