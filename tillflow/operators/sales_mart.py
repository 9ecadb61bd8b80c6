"""Star schema for the dashboards: order line facts that sum to each order's total, and their dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    dayname,
    greatest,
    lit,
    pmod,
    quarter,
    struct,
    when,
    year,
)

from tillflow.functions.amounts import to_money, zero_if_null
from tillflow.functions.clock import trunc_to_month, trunc_to_week
from tillflow.operators.discounts import with_order_discount
from tillflow.operators.relational import join_aggregate
from tillflow.operators.timeline import Timeline, running_count
from tillflow.sources.scratch import materialize


def product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension. `category_name` is null if the category is missing from `categories`."""
    joined = products.join(categories, "category_id", "left")
    return joined.select("product_id", "product_name", "category_id", "category_name")


def customer_dimension(accounts: DataFrame) -> DataFrame:
    """Build the customer dimension from accounts that have a customer record."""
    customers = accounts.where(col("customer_info").isNotNull())
    return customers.select(
        col("user_id").alias("customer_id"), col("fullname").alias("customer_name")
    )


def date_dimension(facts: DataFrame) -> DataFrame:
    """Build the date dimension, with calendar attributes for each day in the fact table."""
    day = col("order_day")
    return (
        facts.select(day)
        .distinct()
        .withColumns(
            {
                "weekday_name": dayname(day),
                "week_start": trunc_to_week(day),
                "month_start": trunc_to_month(day),
                "quarter": quarter(day),
                "year": year(day),
            }
        )
    )


def sales_facts(
    lines: DataFrame,
    orders: DataFrame,
    discounts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build the sales fact table: one row per line of a known order, with its share of the order discount.

    Foreign keys with no matching dimension row become null.
    """
    lines = lines.select(
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        zero_if_null("subtotal").alias("line_amount"),
    )
    allocations = allocate_order_discounts(lines, orders, discounts).select(
        "line_id", struct("share").alias("discounted")
    )
    discount_share = to_money(
        when(col("discounted").isNull(), 0).otherwise(col("discounted.share"))
    )
    return (
        lines.join(orders.select("order_id", "order_date", "customer_id"), "order_id")
        .join(allocations, "line_id", "left")
        .withColumnsRenamed({"product_id": "sold_product", "customer_id": "buyer"})
        .join(customers, col("buyer") == col("customer_id"), "left")
        .join(products, col("sold_product") == col("product_id"), "left")
        .select(
            "line_id",
            "order_id",
            col("order_date").cast("date").alias("order_day"),
            "customer_id",
            "product_id",
            "category_name",
            "quantity",
            to_money("line_amount").alias("line_amount"),
            discount_share.alias("discount_share"),
            to_money(col("line_amount") - discount_share).alias("net"),
        )
    )


def allocate_order_discounts(
    lines: DataFrame, orders: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Allocate each non-zero order discount across the order's lines as `share`, using the largest remainder method.

    Lines are weighted by amount, with negative amounts treated as zero. If no amount is positive, they are weighted
    equally. Each share is rounded down to whole cents, and leftover cents go to the largest remainders, with ties
    broken by lowest line ID. A null discount amount produces null shares.
    """
    lines = lines.withColumn("weight", _to_cents(greatest("line_amount", lit(0))))
    orders_with_code = orders.dropna(subset="discount_order_id").select(
        "order_id", "order_date", "discount_order_id"
    )
    order_totals = (
        lines.join(orders_with_code, "order_id")
        .groupBy(*orders_with_code.columns)
        .agg(
            F.sum("line_amount").alias("line_sum"),
            F.sum("weight").alias("total_weight"),
            count("*").alias("n_lines"),
        )
    )
    discounted = with_order_discount(
        order_totals, discounts, col("line_sum"), col("order_date")
    )
    discounted = materialize(discounted.where(~col("discount_amount").eqNullSafe(0)))

    is_equal_split = col("total_weight") == 0
    denominator = when(is_equal_split, col("n_lines")).otherwise(col("total_weight"))
    numerator = _to_cents(col("discount_amount")) * when(is_equal_split, 1).otherwise(
        col("weight")
    )
    remainder = pmod(numerator, denominator)
    floored_shares = materialize(
        lines.join(discounted, "order_id").select(
            "line_id",
            "order_id",
            "discount_amount",
            call_function("div", numerator - remainder, denominator).alias("cents"),
            (-remainder).alias("claim"),
        )
    )
    leftover_cents = floored_shares.groupBy("order_id").agg(
        (_to_cents(F.max("discount_amount")) - F.sum("cents")).alias("spare")
    )
    ranked = (
        Timeline.of(floored_shares, ["order_id"], ["claim", "line_id"])
        .running(place=running_count())
        .rows()
    )
    share_cents = col("cents") + (col("place") <= col("spare")).cast("int")
    return join_aggregate(ranked, leftover_cents, "order_id").select(
        "line_id", (share_cents.cast("decimal(18,0)") / 100).alias("share")
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(15,0)")
