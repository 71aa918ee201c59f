SELECT week_start, product_id, product_name, total_revenue, total_quantity, order_count
FROM agg_weekly_product_sales WHERE is_top_seller
