SELECT column_name, null_rows FROM (
    UNPIVOT (
        SELECT count(*) FILTER (WHERE order_item_id IS NULL) AS order_item_id,
               count(*) FILTER (WHERE order_id IS NULL) AS order_id,
               count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
               count(*) FILTER (WHERE order_date IS NULL) AS order_date,
               count(*) FILTER (WHERE week_start IS NULL) AS week_start,
               count(*) FILTER (WHERE line_number IS NULL) AS line_number,
               count(*) FILTER (WHERE product_id IS NULL) AS product_id,
               count(*) FILTER (WHERE product_name IS NULL) AS product_name,
               count(*) FILTER (WHERE quantity IS NULL) AS quantity,
               count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
               count(*) FILTER (WHERE line_total IS NULL) AS line_total
        FROM fct_order_item
    ) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
) WHERE null_rows > 0
