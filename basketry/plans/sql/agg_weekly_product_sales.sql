SELECT week_start, product_id, product_name, total_revenue, total_quantity, line_item_count, order_count,
       revenue_rank, is_top_seller
FROM agg_weekly_product_sales
