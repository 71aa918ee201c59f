SELECT order_id, order_total, computed_total,
       CAST(order_total - coalesce(computed_total, 0) AS DECIMAL(38, 2)) AS difference
FROM fct_order WHERE has_total_mismatch
