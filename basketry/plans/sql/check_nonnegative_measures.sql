SELECT 'fct_order_item' AS relation, 'quantity' AS column_name, order_id, CAST(quantity AS DECIMAL(38, 2)) AS value
FROM fct_order_item WHERE quantity <= 0
UNION ALL
SELECT 'fct_order_item', 'unit_price', order_id, CAST(unit_price AS DECIMAL(38, 2)) FROM fct_order_item WHERE unit_price < 0
UNION ALL
SELECT 'fct_order_item', 'line_total', order_id, CAST(line_total AS DECIMAL(38, 2)) FROM fct_order_item WHERE line_total < 0
UNION ALL
SELECT 'stg_orders', 'order_total', order_id, CAST(order_total AS DECIMAL(38, 2)) FROM stg_orders WHERE order_total < 0
