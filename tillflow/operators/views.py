"""The shop's reporting views. Values are returned as stored unless documented otherwise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lower, struct, to_json, when

from tillflow.functions.amounts import to_money
from tillflow.functions.checks import is_in_enum, normalize_enum
from tillflow.model.rules import ROLES
from tillflow.operators.pricing import compute_line_sums
from tillflow.operators.relational import join_on_nullable_key, join_aggregate
from tillflow.operators.sizing import fits_broadcast


def entries(customer_products: DataFrame, kind: str) -> DataFrame:
    """Filter customer_products to one `kind` of entry: reviews, wishlist items or stored cart lines."""
    return customer_products.where(col("kind") == kind)


def _get_employee_names(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        col("user_id").alias("employee_id"), col("fullname").alias("employee_name")
    )


def order_full_info(
    totals: DataFrame,
    lines: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    discounts: DataFrame,
) -> DataFrame:
    """Denormalize order lines with a known customer and product. `total_amount` repeats per line, so don't sum it."""
    customers = accounts.where(col("customer_info").isNotNull())
    addresses = customers.select(
        col("user_id").alias("customer_id"), "customer_info.address"
    )
    # Few accounts ever handle an order. If they fit the broadcast threshold, the join avoids shuffling the orders.
    staff = _get_employee_names(accounts).join(
        totals.select("employee_id").distinct(), "employee_id", "left_semi"
    )
    orders = totals.select(
        "order_id", "order_date", "status", "total_amount", "customer_id", "employee_id"
    )
    orders = join_aggregate(orders.join(addresses, "customer_id"), staff, "employee_id")
    discount_codes = discounts.select("discount_id", "discount_code").toDF(
        "discount_product_id", "discount_applied"
    )
    product_names = products.select("product_id", "product_name")

    def enrich_lines(df: DataFrame) -> DataFrame:
        return join_aggregate(
            df.join(product_names, "product_id"), orders, "order_id", "inner"
        )

    # Join the codes after all shuffles if they can be broadcast. Otherwise join them first, while the rows are narrow.
    if fits_broadcast(discount_codes):
        enriched = enrich_lines(lines).join(
            discount_codes, "discount_product_id", "left"
        )
    else:
        enriched = enrich_lines(
            join_on_nullable_key(lines, discount_codes, "discount_product_id")
        )
    return enriched.select(
        "line_id",
        "order_id",
        "order_date",
        "status",
        "total_amount",
        "customer_id",
        "address",
        "employee_name",
        "product_name",
        "quantity",
        "unit_price",
        "discount_applied",
    )


def product_inventory(
    stock: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Join stock rows to their product and warehouse, dropping unmatched rows."""
    joined = stock.join(warehouses, "storage_id").join(products, "product_id")
    city = col("city").alias("warehouse_city")
    return joined.select(
        "stock_id", "product_id", "product_name", "storage_id", city, "inventory"
    )


def product_reviews(customer_products: DataFrame, products: DataFrame) -> DataFrame:
    """Join stored reviews to their product, dropping unmatched rows."""
    reviews = entries(customer_products, "review").join(products, "product_id")
    review_date = col("entry_date").alias("review_date")
    return reviews.select(
        "product_id", "customer_id", "product_name", "rating", "content", review_date
    )


def customer_directory(accounts: DataFrame) -> DataFrame:
    """List the accounts that have both the customer role and a `customer_info` record."""
    return accounts.where(
        is_in_enum("user_role", "Customer") & col("customer_info").isNotNull()
    ).select(
        col("user_id").alias("customer_id"),
        "fullname",
        "email",
        "customer_info.address",
        "sex",
        col("customer_info.dob").alias("date_of_birth"),
        "created_date",
        "customer_info.loyalty_points",
    )


def bill_summary(
    bills: DataFrame, orders: DataFrame, lines: DataFrame, accounts: DataFrame
) -> DataFrame:
    """List the bills for orders that have lines and an employee, with the order amount before discounts and fees."""
    billable_orders = orders.join(compute_line_sums(lines), "order_id").join(
        _get_employee_names(accounts), "employee_id"
    )
    amounts = billable_orders.select(
        "order_id", "employee_name", to_money("gross").alias("total_bill_amount")
    )
    bill_details = bills.select(
        "bill_id",
        "order_id",
        "transaction_id",
        "create_date",
        "status",
        "payment_method",
    )
    return join_aggregate(bill_details, amounts, "order_id", "inner").select(
        *bill_details.columns, "employee_name", "total_bill_amount"
    )


def staff_directory(accounts: DataFrame) -> DataFrame:
    """List the employees and admins that have an info record for their role. The other role's fields are null."""
    role = col("user_role")
    masked_accounts = accounts.withColumn(
        "user_role", normalize_enum(role, ROLES)
    ).withColumns(
        {
            "employee_info": when(role == "Employee", col("employee_info")),
            "admin_info": when(role == "Admin", col("admin_info")),
        }
    )
    return masked_accounts.where(
        col("employee_info").isNotNull() | col("admin_info").isNotNull()
    ).select(
        "user_id",
        "username",
        "fullname",
        "user_role",
        "created_date",
        "updated_date",
        "employee_info.*",
        "admin_info.*",
    )


def build_role_profiles(accounts: DataFrame) -> DataFrame:
    """Return each account with its role-specific details as a JSON string, or null if that record is missing."""
    role = lower("user_role")

    def serialize_role_info(role_name: str, *fields: str) -> Column:
        info_col = f"{role_name}_info"
        json_text = to_json(
            struct(*(f"{info_col}.{field}" for field in fields)),
            {"ignoreNullFields": "false"},
        )
        return when((role == role_name) & col(info_col).isNotNull(), json_text)

    extra_info = coalesce(
        serialize_role_info("customer", "dob", "address"),
        serialize_role_info("employee", "department", "internal_id"),
        serialize_role_info("admin", "admin_level"),
    )
    return accounts.select(
        "user_id",
        "email",
        "fullname",
        "sex",
        role.alias("user_role"),
        extra_info.alias("extra_info"),
    )
