SELECT week_start, product_id, total_revenue, total_quantity, revenue_rank FROM agg_weekly_product_sales
WHERE coalesce(total_revenue < 0, false) OR coalesce(total_quantity <= 0, false) OR coalesce(revenue_rank < 1, false)
