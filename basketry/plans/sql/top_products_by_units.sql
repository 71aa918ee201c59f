SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product_id) AS INTEGER) AS rank_position, product_id, total_quantity
FROM (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fct_order_item GROUP BY product_id)
WHERE product_id IS NOT NULL AND total_quantity IS NOT NULL
ORDER BY total_quantity DESC, product_id LIMIT 5
