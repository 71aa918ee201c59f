SELECT product_name, CAST(sum(line_total) AS DECIMAL(38, 2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT product_id) AS product_ids
FROM fct_order_item GROUP BY product_name
