SELECT (SELECT count(*) FROM raw) AS raw_rows,
       (SELECT count(*) FROM raw WHERE contains(customer_phone, '"')) AS quoted_phones,
       (SELECT count(*) FROM raw WHERE customer_email <> lower(customer_email)) AS mixed_case_emails,
       (SELECT count(*) FROM dim_customer) AS customers,
       (SELECT count(*) FROM dim_customer WHERE is_valid_phone) AS valid_phones,
       (SELECT count(*) FROM dim_customer WHERE is_valid_email) AS valid_emails,
       (SELECT count(*) FROM dim_customer WHERE NOT has_valid_contact) AS unreachable
