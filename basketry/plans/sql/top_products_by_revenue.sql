SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank_position, product_id, total_revenue
FROM (SELECT product_id, CAST(sum(line_total) AS DECIMAL(38, 2)) AS total_revenue FROM fct_order_item GROUP BY product_id)
WHERE product_id IS NOT NULL AND total_revenue IS NOT NULL
ORDER BY total_revenue DESC, product_id LIMIT 5
