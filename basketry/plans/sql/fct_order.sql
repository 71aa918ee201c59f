SELECT * FROM fct_order
