SELECT * FROM fct_order_item
