"""Jobs that price lines, orders and deliveries, and track discount codes and loyalty points."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tillflow.functions.amounts import to_money
from tillflow.functions.clock import timestamp_lit
from tillflow.model.policy import EXPORT_TIME
from tillflow.operators import discounts, pricing
from tillflow.operators.changes import update_rows
from tillflow.sources.shop import Shop, open_shop
from tillflow.sources.snapshots import SchemaProjection


def compute_shop_order_totals(shop: Shop) -> DataFrame:
    """Return all orders with their computed totals."""
    return pricing.order_totals(
        shop["shop_orders"], shop["order_detail"], shop["discounts"]
    )


def with_stored_totals(shop: Shop) -> DataFrame:
    """Return all orders with `total_amount` from the `order_totals` table, falling back to the computed total."""
    orders = compute_shop_order_totals(shop).select(
        *shop["shop_orders"].columns, "total_amount"
    )
    if "order_totals" not in shop:
        return orders
    return update_rows(orders, shop["order_totals"].select("order_id", "total_amount"))


def valid_discounts(
    spark: SparkSession, input_dir: str, clock: datetime = EXPORT_TIME
) -> DataFrame:
    """List the discount codes that are usable as of `clock`."""
    return discounts.get_usable_codes(
        open_shop(spark, input_dir)["discounts"], timestamp_lit(clock)
    ).select(
        "discount_id",
        "discount_code",
        lower("type_discount").alias("type_discount"),
        "category_id",
        "min_value_apply",
        "max_discount",
        "end_date",
        "uses_left",
    )


def reprice_order_lines(
    spark: SparkSession, input_dir: str, clock: datetime = EXPORT_TIME
) -> DataFrame:
    """Reprice every order line as if it were inserted at `clock`, and compare with the amount charged."""
    shop = open_shop(spark, input_dir)
    lines = shop["order_detail"].withColumnRenamed("subtotal", "charged")
    return pricing.price_lines(
        lines, shop["products"], shop["discounts"], timestamp_lit(clock)
    ).select(
        "line_id",
        col("unit_price").alias("new_unit_price"),
        "discount_amount",
        to_money("subtotal").alias("new_subtotal"),
        to_money(col("subtotal") - col("charged")).alias("difference"),
    )


def order_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute every order's total from its lines and discount code.

    Publishes the orders with their totals, and the `order_totals` table that the order line jobs update incrementally.
    """
    shop = open_shop(spark, input_dir)
    draft = shop.draft(output_dir)
    draft.write("priced_orders", compute_shop_order_totals(shop).drop("gross"))
    return draft.commit(
        order_totals=SchemaProjection("priced_orders", pricing.TOTALS_SCHEMA)
    )["order_totals"]


def delivery_discounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply delivery discount codes to shipping fees."""
    shop = open_shop(spark, input_dir)
    return pricing.compute_delivery_fees(
        shop["deliveries"], shop["shop_orders"], shop["discounts"]
    )


def order_payable_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each order's gross amount with the amount payable after all discounts and fees."""
    return pricing.compute_payable_breakdown(
        compute_shop_order_totals(open_shop(spark, input_dir)),
        delivery_discounts(spark, input_dir),
    )


def discount_usage_counters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Increment each discount code's usage counter by the number of orders and deliveries that reference it."""
    shop = open_shop(spark, input_dir)
    draft = shop.draft(output_dir)
    usage = discounts.compute_usage_counters(
        shop["discounts"], shop["shop_orders"], shop["deliveries"]
    )
    usage = draft.write("code_usage", usage)
    usage_counters = usage.select(
        "discount_id", col("new_usagecount").alias("usagecount")
    )
    draft.commit(discounts=update_rows(shop["discounts"], usage_counters))
    return usage


def discount_redemptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number each discount code's redemptions chronologically and flag those within its usage limit."""
    shop = open_shop(spark, input_dir)
    return discounts.get_redemptions(
        shop["discounts"], shop["shop_orders"], shop["deliveries"]
    )


def loyalty_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute loyalty points per order and each customer's running balance."""
    shop = open_shop(spark, input_dir)
    return pricing.compute_loyalty_balances(
        compute_shop_order_totals(shop), shop["accounts"]
    )
