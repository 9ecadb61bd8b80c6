"""Reporting views. Each is returned as a DataFrame and registered as a temp view of the same name for SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from tillflow.operators import views
from tillflow.plans.pricing import compute_shop_order_totals
from tillflow.sources.shop import open_shop


def _register_view(name: str, view: DataFrame) -> DataFrame:
    view.createOrReplaceTempView(name)
    return view


def _filter_by_product(view: DataFrame, product_id: int | None) -> DataFrame:
    return view if product_id is None else view.where(col("product_id") == product_id)


def order_full_info(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every order line with its order, customer address, employee, product and line-level discount code."""
    shop = open_shop(spark, input_dir)
    view = views.order_full_info(
        compute_shop_order_totals(shop),
        shop["order_detail"],
        shop["accounts"],
        shop["products"],
        shop["discounts"],
    )
    return _register_view("order_full_info", view)


def product_inventory(
    spark: SparkSession,
    input_dir: str,
    city: str | None = None,
    product_name: str | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Return the stock per product and warehouse, optionally filtered by city or product (case-insensitive)."""
    shop = open_shop(spark, input_dir)
    view = views.product_inventory(
        shop["product_storage"], shop["products"], shop["warehouses"]
    )
    view = _register_view("product_inventory", view)
    for column, filter_value in (
        ("warehouse_city", city),
        ("product_name", product_name),
    ):
        if filter_value is not None:
            view = view.where(lower(column) == lower(lit(filter_value)))
    return _filter_by_product(view, product_id)


def product_reviews(
    spark: SparkSession, input_dir: str, product_id: int | None = None
) -> DataFrame:
    """Return every stored review with its product name, optionally filtered by product."""
    shop = open_shop(spark, input_dir)
    view = _register_view(
        "product_reviews",
        views.product_reviews(shop["customer_products"], shop["products"]),
    )
    return _filter_by_product(view, product_id)


def customer_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the profile of every user with the customer role."""
    return _register_view(
        "customer_directory",
        views.customer_directory(open_shop(spark, input_dir)["accounts"]),
    )


def bill_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each bill with its order's employee and gross amount."""
    shop = open_shop(spark, input_dir)
    view = views.bill_summary(
        shop["bills"], shop["shop_orders"], shop["order_detail"], shop["accounts"]
    )
    return _register_view("bill_summary", view)


def staff_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all employees and admins with their role-specific fields."""
    return _register_view(
        "staff_directory",
        views.staff_directory(open_shop(spark, input_dir)["accounts"]),
    )


VIEWS = (
    order_full_info,
    product_inventory,
    product_reviews,
    customer_directory,
    bill_summary,
    staff_directory,
)


def sql_lookup(spark: SparkSession, input_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement over the shop's tables and reporting views."""
    shop = open_shop(spark, input_dir)
    for table in shop.tables:
        shop[table].createOrReplaceTempView(table)
    for build_view in VIEWS:
        build_view(spark, input_dir)
    return spark.sql(statement)
