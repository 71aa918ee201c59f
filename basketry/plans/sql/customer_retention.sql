, dated AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month FROM stg_orders WHERE order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month),
spent AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(line_total) AS revenue
  FROM fct_order_item WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_after, count(*) AS active_customers,
  any_value(cohort_customers) AS cohort_customers, coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue
FROM (SELECT DISTINCT * FROM dated) JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) LEFT JOIN spent USING (customer_id, month)
GROUP BY cohort_month, month
