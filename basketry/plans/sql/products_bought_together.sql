, bought AS (SELECT DISTINCT order_id, product_id FROM fct_order_item WHERE product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
  any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM bought) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
