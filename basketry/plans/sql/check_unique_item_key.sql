SELECT order_id, line_number, count(*) AS n_records FROM fct_order_item GROUP BY order_id, line_number HAVING count(*) > 1
