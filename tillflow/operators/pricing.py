"""Compute line prices, order totals, delivery fees and loyalty points. Amounts are never clamped at zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillflow.functions.amounts import (
    to_money,
    zero_if_null,
    calculate_loyalty_points,
    sum_or_zero,
)
from tillflow.operators.discounts import (
    with_delivery_discount,
    with_line_discount,
    with_order_discount,
)
from tillflow.operators.relational import join_aggregate
from tillflow.operators.timeline import Timeline, running_sum

# Columns of the published `order_totals` table.
TOTALS_COLUMNS = ("order_id", "n_lines", "line_sum", "discount_amount", "total_amount")
TOTALS_SCHEMA = """
    order_id bigint, n_lines bigint, line_sum decimal(38,2), discount_amount decimal(10,2),
    total_amount decimal(38,2)"""


def compute_gross_amount() -> Column:
    """Return the line amount before discounts."""
    return col("quantity") * col("unit_price")


def price_lines(
    lines: DataFrame, products: DataFrame, discounts: DataFrame, as_of: Column
) -> DataFrame:
    """Add the catalogue `unit_price`, the `discount_amount` and the `subtotal` to each line.

    Any existing unit price is overwritten. The discount applies once per line, not per unit.
    """
    catalogue = products.select(
        "product_id", col("price").alias("unit_price"), "category_id"
    )
    priced = lines.drop("unit_price", "category_id").join(
        catalogue, "product_id", "left"
    )
    discounted = with_line_discount(priced, discounts, compute_gross_amount(), as_of)
    return discounted.withColumn(
        "subtotal", compute_gross_amount() - col("discount_amount")
    ).drop("category_id")


def compute_line_sums(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order into `n_lines`, the `line_sum` of stored subtotals and `gross` (null if unknown)."""
    return lines.groupBy("order_id").agg(
        count("*").alias("n_lines"),
        sum_or_zero("subtotal").alias("line_sum"),
        F.sum(compute_gross_amount()).alias("gross"),
    )


def with_total(
    orders: DataFrame,
    discounts: DataFrame,
    as_of: Column,
    uncounted_uses: Column | int = 0,
) -> DataFrame:
    """Add `discount_amount` and `total_amount` based on `line_sum`. A null sum is treated as 0 and gets no discount."""
    discounted = with_order_discount(
        orders, discounts, col("line_sum"), as_of, uncounted_uses
    )
    line_sum = zero_if_null("line_sum")
    total = line_sum - col("discount_amount")
    return discounted.withColumns(
        {"line_sum": to_money(line_sum), "total_amount": to_money(total)}
    )


def order_totals(
    orders: DataFrame, lines: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Add line sums and totals to orders. The order discount code is validated as of the order date."""
    orders_with_sums = orders.join(
        compute_line_sums(lines), "order_id", "left"
    ).withColumn("n_lines", zero_if_null("n_lines"))
    return with_total(orders_with_sums, discounts, col("order_date"))


def recompute_totals(
    affected_orders: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    discounts: DataFrame,
) -> DataFrame:
    """Recompute totals for `affected_orders` only, which must include their latest change time as `changed_at`.

    The order discount code is revalidated as of that time, even if the order has no remaining lines.
    """
    line_sums = compute_line_sums(
        join_aggregate(lines, affected_orders, "order_id", "left_semi")
    ).drop("gross")
    orders_with_sums = affected_orders.join(
        orders.select("order_id", "discount_order_id"), "order_id"
    ).join(line_sums, "order_id", "left")
    orders_with_sums = orders_with_sums.withColumns(
        {"n_lines": zero_if_null("n_lines"), "line_sum": zero_if_null("line_sum")}
    )
    return with_total(orders_with_sums, discounts, col("changed_at")).drop(
        "discount_order_id"
    )


def compute_delivery_fees(
    deliveries: DataFrame, orders: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Compute each delivery's gross and net fee. The discount code is validated as of the order date."""
    deliveries_with_date = deliveries.join(
        orders.select("order_id", "order_date"), "order_id", "left"
    )
    net_fee = to_money(col("price_delivery") - col("discount_amount"))
    return with_delivery_discount(
        deliveries_with_date, discounts, col("order_date")
    ).select(
        "delivery_id",
        "order_id",
        "price_delivery",
        "discount_amount",
        net_fee.alias("net_fee"),
    )


def compute_payable_breakdown(totals: DataFrame, fees: DataFrame) -> DataFrame:
    """Break down each order from gross to payable amount. A null discount propagates to the sums that include it."""
    all_discounts_known = count("discount_amount") == count("*")
    fees_by_order = fees.groupBy("order_id").agg(
        F.sum("price_delivery").alias("fees"),
        when(all_discounts_known, F.sum("discount_amount")).alias("fee_discount"),
    )
    fee_discount = when(col("fees").isNull(), 0).otherwise(col("fee_discount"))
    return totals.join(fees_by_order, "order_id", "left").select(
        "order_id",
        to_money(zero_if_null("gross")).alias("gross"),
        "line_sum",
        to_money("discount_amount").alias("order_discount"),
        to_money(zero_if_null("fees")).alias("fees"),
        to_money(fee_discount).alias("fee_discount"),
        to_money(col("total_amount") + zero_if_null("fees") - fee_discount).alias(
            "payable"
        ),
    )


def compute_loyalty_balances(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each order's loyalty points and the customer's running balance, starting from the stored balance."""
    order_points = totals.select(
        "order_id",
        "customer_id",
        "order_date",
        calculate_loyalty_points(col("total_amount")).alias("points"),
    )
    timeline = Timeline.of(order_points, ["customer_id"], ["order_date", "order_id"])
    opening_balances = accounts.select(
        col("user_id").alias("customer_id"), "customer_info.loyalty_points"
    )
    running_points = (
        timeline.running(earned=running_sum(col("points")))
        .rows()
        .join(opening_balances, "customer_id", "left")
    )
    balance = zero_if_null("loyalty_points") + col("earned")
    return running_points.select(
        "order_id", "customer_id", "points", balance.alias("balance")
    )
