SELECT week_start, product_id, product_name, total_revenue, revenue_rank
FROM agg_weekly_product_sales WHERE revenue_rank <= 3
