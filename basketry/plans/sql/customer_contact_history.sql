, days AS (
    SELECT * FROM customer_rows WHERE order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date
                               ORDER BY order_id DESC, customer_name DESC, customer_phone DESC, customer_email DESC) = 1
),
changes AS (
    SELECT * FROM days
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
    QUALIFY lag(order_date) OVER w IS NULL
         OR (customer_name, customer_phone, customer_email)
            IS DISTINCT FROM (lag(customer_name) OVER w, lag(customer_phone) OVER w, lag(customer_email) OVER w)
)
SELECT customer_id, order_date AS valid_from, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS valid_to,
       customer_name, customer_phone, customer_email,
       regexp_full_match(customer_phone, '\+[0-9]{1,3}-[0-9]{6,10}') AS is_valid_phone,
       regexp_full_match(customer_email, '[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}')
           AND customer_email NOT IN ('n/a', 'na', 'none', 'unknown', 'invalid-email') AS is_valid_email
FROM changes
