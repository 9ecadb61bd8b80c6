"""Build orders and order lines from the items checked out of live carts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from tillflow.functions.amounts import to_money
from tillflow.functions.checks import is_not_true, first_matching_case
from tillflow.operators.accounts import get_customer_ids
from tillflow.operators.changes import assign_ids
from tillflow.operators.live_carts import get_valid_selections
from tillflow.operators.relational import REQUEST_ORDER, with_exists_flag


def price_items(items: DataFrame) -> DataFrame:
    """Price each ordered item's full cart `quantity` at the catalogue price, without discount codes."""
    subtotal = to_money(col("quantity") * col("price")).alias("subtotal")
    unit_price = col("price").alias("unit_price")
    return items.select(
        *REQUEST_ORDER, "product_id", "customer_id", "quantity", unit_price, subtotal
    )


def build_new_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one `processing` order per non-empty checkout and assign the next order ids."""
    order_totals = items.groupBy(*REQUEST_ORDER, "customer_id").agg(
        count("*").alias("n_lines"), F.sum("subtotal").alias("line_sum")
    )
    initial_values = {
        "order_date": col("ts"),
        "status": lit("processing"),
        "discount_order_id": lit(None).cast("bigint"),
    }
    return assign_ids(order_totals, orders, REQUEST_ORDER).withColumns(initial_values)


def new_lines(
    items: DataFrame, new_orders: DataFrame, existing_lines: DataFrame
) -> DataFrame:
    """Build the lines of `new_orders` from the items and assign the next line ids."""
    order_items = items.join(new_orders.select("request_id", "order_id"), "request_id")
    return assign_ids(order_items, existing_lines, ["order_id", "product_id"])


def find_empty_checkouts(
    checkouts: DataFrame, new_orders: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the checkouts that produced no order, each with a `reason`."""
    empty_checkouts = checkouts.join(new_orders, "request_id", "left_anti")
    reason = first_matching_case(
        unknown_customer=~col("is_customer"),
        no_selection=is_not_true(size(get_valid_selections()) > 0),
    )
    flagged = with_exists_flag(
        empty_checkouts, "customer_id", get_customer_ids(accounts), "is_customer"
    )
    return flagged.select(
        "request_id",
        "ts",
        "customer_id",
        reason.otherwise("nothing_in_cart").alias("reason"),
    )
