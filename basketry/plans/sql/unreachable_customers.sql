SELECT customer_id, customer_name, customer_phone, customer_email FROM dim_customer WHERE NOT has_valid_contact
