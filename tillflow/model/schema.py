"""Explicit schemas for the shop's tables and logs. Schemas are never inferred from files."""

TABLE_SCHEMAS = {
    "accounts": """
        user_id bigint, username string, password_hashed string, user_role string,
        created_date timestamp_ntz, updated_date timestamp_ntz, fullname string, sex string, email string,
        customer_info struct<address: string, dob: date, loyalty_points: bigint>,
        employee_info struct<department: string, internal_id: int, hire_date: timestamp_ntz>,
        admin_info struct<admin_level: string, granted_date: timestamp_ntz>""",
    "products": """
        product_id bigint, product_name string, description string, price decimal(10,2), category_id bigint,
        detail string""",
    "warehouses": """
        storage_id bigint, city string, capacity bigint, manager_id bigint, create_at timestamp_ntz,
        update_at timestamp_ntz""",
    "product_storage": """
        stock_id bigint, product_id bigint, storage_id bigint, inventory bigint""",
    "discounts": """
        discount_id bigint, discount_code string, min_value_apply decimal(10,2), max_discount decimal(10,2),
        type_discount string, start_date timestamp_ntz, end_date timestamp_ntz, usagecount bigint,
        category_id bigint, usagelimit int, is_active boolean""",
    "shop_orders": """
        order_id bigint, order_date timestamp_ntz, customer_id bigint, status string, employee_id bigint,
        discount_order_id bigint""",
    "order_detail": """
        line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2),
        discount_product_id bigint, subtotal decimal(15,2)""",
    "bills": """
        bill_id bigint, order_id bigint, transaction_id string, create_date timestamp_ntz,
        due_date timestamp_ntz, status string, payment_method string, paid_date timestamp_ntz""",
    "deliveries": """
        delivery_id bigint, order_id bigint, shipping_address string, carrier string, estimated_date date,
        delivered_date date, price_delivery decimal(10,2), delivery_discount bigint""",
    "customer_products": """
        entry_id bigint, kind string, customer_id bigint, product_id bigint, rating smallint, content string,
        quantity int, entry_date timestamp_ntz""",
}

LOG_SCHEMAS = {
    "app_requests": """
        request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, op string, token string,
        username string, email string, password_hashed string, asked_role string, customer_id bigint,
        product_id bigint, quantity int, selections array<struct<product_id: bigint, quantity: int>>,
        search_text string, scenario string, elapsed_s double""",
    "db_calls": """
        call_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, op string, user_id bigint,
        employee_id bigint, order_id bigint, line_id bigint, product_id bigint, discount_id bigint,
        category_id bigint, new_user_id bigint, new_order_id bigint, new_product_id bigint,
        new_discount_id bigint, status string, quantity int, amount decimal(15,2), rating smallint,
        body string,
        user_args struct<
            username: string, password_hashed: string, user_role: string, fullname: string, sex: string,
            email: string, address: string, dob: date, department: string, internal_id: int,
            hire_date: timestamp_ntz, admin_level: string, granted_date: timestamp_ntz>,
        product_args struct<product_name: string, description: string>""",
}

# The categories table is supplied separately from the export and may be missing.
CATEGORY_SCHEMAS = {"categories": "category_id bigint, category_name string"}

SCHEMAS = TABLE_SCHEMAS | CATEGORY_SCHEMAS | LOG_SCHEMAS


def primary_key(table: str) -> str:
    """Return the primary key column of a table or log, which is always its first column."""
    return SCHEMAS[table].split()[0]
