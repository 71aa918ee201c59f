SELECT product_id, count(*) AS n_records FROM fct_order_item
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT 'PR' || lpad(CAST(i AS VARCHAR), 4, '0') FROM range(1, 41) t(i))
GROUP BY product_id
