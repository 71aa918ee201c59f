-- The order models over the snapshot extract `order_extract`, in DuckDB SQL,
-- written independently of the Spark jobs to cross-check them. Each query
-- file below is appended to this WITH list.
WITH raw AS (
    SELECT customer_id, customer_name, customer_phone, customer_email, order_id, order_date, order_total, order_items,
           sha256(concat_ws(chr(31), customer_id, customer_name, customer_phone, customer_email,
                            order_id, order_date, order_total, order_items)) AS _source_row_hash,
           TIMESTAMP '2024-12-01 00:00:00' AS _loaded_at
    FROM order_extract
),
stg_orders AS (
    SELECT trim(order_id, ' ') AS order_id,
           trim(customer_id, ' ') AS customer_id,
           CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(trim(order_date, ' '), '%Y-%m-%d') AS DATE) END AS order_date,
           CASE WHEN regexp_full_match(trim(order_total, ' '), '[+-]?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(trim(order_total, ' ') AS DECIMAL(12, 2)) END AS order_total,
           CASE WHEN trim(order_items, ' ') <> '' THEN CAST(order_items AS JSON) END AS order_items,
           _source_row_hash,
           _loaded_at
    FROM raw
),
stg_order_items AS (
    SELECT o.order_id,
           CAST(e.key AS INTEGER) AS line_number,
           trim(json_extract_string(e.value, '$.product_id'), ' ') AS product_id,
           trim(json_extract_string(e.value, '$.product_name'), ' ') AS product_name,
           CAST(round(CAST(trim(json_extract_string(e.value, '$.quantity'), ' ') AS DECIMAL(38, 6)), 0) AS BIGINT) AS quantity,
           CAST(trim(json_extract_string(e.value, '$.price'), ' ') AS DECIMAL(12, 2)) AS unit_price
    FROM stg_orders o, json_each(o.order_items) e
    WHERE json_type(o.order_items) = 'ARRAY'
),
customer_rows AS (
    SELECT trim(customer_id, ' ') AS customer_id,
           CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(trim(order_date, ' '), '%Y-%m-%d') AS DATE) END AS order_date,
           trim(order_id, ' ') AS order_id,
           trim(customer_name, ' ') AS customer_name,
           replace(customer_phone, '"', '') AS customer_phone,
           lower(trim(customer_email, ' ')) AS customer_email
    FROM raw
),
latest_customer_rows AS (
    SELECT *, row_number() OVER (
               PARTITION BY customer_id
               ORDER BY order_date DESC NULLS LAST, order_id DESC, customer_name DESC, customer_phone DESC, customer_email DESC
           ) AS rn
    FROM customer_rows
),
stg_customers AS (
    SELECT customer_id, customer_name, customer_phone, customer_email,
           regexp_full_match(customer_phone, '\+[0-9]{1,3}-[0-9]{6,10}') AS is_valid_phone,
           regexp_full_match(customer_email, '[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}')
               AND customer_email NOT IN ('n/a', 'na', 'none', 'unknown', 'invalid-email') AS is_valid_email
    FROM latest_customer_rows
    WHERE rn = 1
),
dim_customer AS (
    SELECT *, is_valid_phone OR is_valid_email AS has_valid_contact FROM stg_customers
),
fct_order_item AS (
    SELECT md5(i.order_id || '-' || CAST(i.line_number AS VARCHAR)) AS order_item_id,
           i.order_id, o.customer_id, o.order_date,
           CAST(date_trunc('week', o.order_date) AS DATE) AS week_start,
           i.line_number, i.product_id, i.product_name, i.quantity, i.unit_price,
           CAST(i.quantity * i.unit_price AS DECIMAL(33, 2)) AS line_total
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
),
order_rollup AS (
    SELECT order_id, count(*) AS line_item_count, sum(quantity) AS total_quantity, sum(line_total) AS computed_total
    FROM fct_order_item GROUP BY order_id
),
fct_order AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.order_total,
           CAST(r.computed_total AS DECIMAL(38, 2)) AS computed_total,
           r.line_item_count,
           CAST(r.total_quantity AS BIGINT) AS total_quantity,
           CASE WHEN o.order_total IS NULL THEN NULL
                ELSE coalesce(r.computed_total, 0) <> o.order_total END AS has_total_mismatch,
           o._source_row_hash, o._loaded_at
    FROM stg_orders o LEFT JOIN order_rollup r ON o.order_id = r.order_id
),
weekly_rollup AS (
    SELECT week_start, product_id, max(product_name) AS product_name,
           CAST(sum(line_total) AS DECIMAL(38, 2)) AS total_revenue,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           count(*) AS line_item_count,
           count(DISTINCT order_id) AS order_count
    FROM fct_order_item GROUP BY week_start, product_id
),
agg_weekly_product_sales AS (
    SELECT *, revenue_rank = 1 AS is_top_seller FROM (
        SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank
        FROM weekly_rollup
    )
)
