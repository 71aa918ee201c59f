SELECT (SELECT CAST(sum(line_total) AS DECIMAL(38, 2)) FROM fct_order_item) AS total_revenue,
       (SELECT CAST(sum(quantity) AS BIGINT) FROM fct_order_item) AS total_quantity,
       (SELECT count(order_item_id) FROM fct_order_item) AS line_count,
       (SELECT count(order_id) FROM fct_order) AS order_count,
       (SELECT count(*) FROM dim_customer) AS customer_count
