SELECT product_id, CAST(sum(line_total) AS DECIMAL(38, 2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(order_item_id) AS line_count
FROM fct_order_item GROUP BY product_id
