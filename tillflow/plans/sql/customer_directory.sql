SELECT user_id AS customer_id, fullname, email, customer_info.address, sex, customer_info.dob AS date_of_birth,
    created_date, customer_info.loyalty_points
FROM accounts WHERE lower(user_role) = 'customer' AND customer_info IS NOT NULL
