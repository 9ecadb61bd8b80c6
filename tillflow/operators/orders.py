"""Create orders and priced lines from JSON baskets. Each order is accepted or rejected atomically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    count_if,
    forall,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tillflow.functions import strict_json
from tillflow.functions.checks import is_not_true, first_matching_case, is_in_enum
from tillflow.model.rules import ORDER_STATUSES
from tillflow.operators.accounts import get_customer_ids, get_employee_ids
from tillflow.operators.discounts import with_use_numbers
from tillflow.operators.pricing import compute_gross_amount, with_total
from tillflow.operators.relational import CALL_ORDER, with_exists_flag
from tillflow.sources.scratch import materialize


def filter_by_status(orders: DataFrame, *statuses: str) -> DataFrame:
    """Return orders with any of the given statuses."""
    return orders.where(is_in_enum("status", *statuses))


def join_order_lines(orders: DataFrame, lines: DataFrame, *statuses: str) -> DataFrame:
    """Inner join lines to their orders, optionally filtering by order status."""
    return lines.join(
        filter_by_status(orders, *statuses) if statuses else orders, "order_id"
    )


def parse_basket(body: Column) -> Column:
    """Parse a JSON array into `(product_id, quantity)` structs. Return null unless every item has both as integers."""

    def cast_item(item: Column) -> Column:
        return struct(
            strict_json.as_integer(item["product_id"], "bigint").alias("product_id"),
            strict_json.as_integer(item["quantity"], "int").alias("quantity"),
        )

    def null_if_incomplete(basket: Column) -> Column:
        is_complete = forall(
            basket,
            lambda item: item["product_id"].isNotNull() & item["quantity"].isNotNull(),
        )
        return when(is_complete, basket)

    basket = transform(
        strict_json.parse_array_members(body, ["product_id", "quantity"]), cast_item
    )
    # Bind the basket to a lambda variable so the JSON is parsed once rather than once per reference.
    return transform(array(basket), null_if_incomplete)[0]


def parse_order_calls(calls: DataFrame) -> DataFrame:
    """Map call columns to the orders schema and parse the body into `basket`."""
    renamed = calls.withColumnsRenamed(
        {"user_id": "customer_id", "discount_id": "discount_order_id"}
    )
    parsed_columns = {
        "basket": parse_basket(col("body")),
        "order_date": col("ts"),
        "status": lower("status"),
    }
    return renamed.withColumns(parsed_columns).drop("body")


def get_order_outcome(known_customer: Column, known_employee: Column) -> Column:
    """Return an order call's validation outcome. Requires its foreign keys to have been looked up."""
    basket = col("basket")
    return first_matching_case(
        bad_status=is_not_true(col("status").isin(*ORDER_STATUSES)),
        unknown_customer=~known_customer,
        unknown_employee=col("employee_id").isNotNull() & ~known_employee,
        unknown_discount=col("discount_order_id").isNotNull() & ~col("known_discount"),
        bad_json=basket.isNull(),
        bad_quantity=array_min(basket["quantity"]) < 1,
        unknown_product=col("n_unknown") > 0,
        duplicate_product=size(array_distinct(basket["product_id"])) < size(basket),
    ).otherwise("created")


def explode_basket_items(calls: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode baskets into one row per item, with its `item_no` and the call's `columns`."""
    return calls.select(*columns, posexplode("basket").alias("item_no", "item")).select(
        *columns, "item_no", "item.*"
    )


def basket_lines(
    calls: DataFrame, products: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return `explode_basket_items` rows with unit price and subtotal, both null for unknown products."""
    prices = products.select("product_id", col("price").alias("unit_price"))
    return (
        explode_basket_items(calls, columns)
        .join(prices, "product_id", "left")
        .withColumn("subtotal", compute_gross_amount())
    )


def compute_basket_sums(lines: DataFrame) -> DataFrame:
    """Compute each call's `line_sum` and count of unpriced basket items."""
    n_unknown = count_if(col("unit_price").isNull())
    return lines.groupBy("call_id").agg(
        F.sum("subtotal").alias("line_sum"), n_unknown.alias("n_unknown")
    )


def validate_orders(
    calls: DataFrame, accounts: DataFrame, products: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Add each order call's `outcome` and `line_sum`. Orders are not rejected for insufficient stock."""
    calls = materialize(parse_order_calls(calls))
    enriched = calls.join(
        compute_basket_sums(basket_lines(calls, products, ["call_id"])),
        "call_id",
        "left",
    )
    enriched = with_exists_flag(
        enriched, "customer_id", get_customer_ids(accounts), "known_customer"
    )
    enriched = with_exists_flag(
        enriched, "employee_id", get_employee_ids(accounts), "known_employee"
    )
    enriched = with_exists_flag(
        enriched, "discount_order_id", discounts, "known_discount"
    )
    outcome = get_order_outcome(col("known_customer"), col("known_employee"))
    return enriched.select(*calls.columns, "line_sum", outcome.alias("outcome"))


def compute_new_order_totals(new_orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute totals for new orders. Each use of a discount code counts toward its limit before the order is priced."""
    order_summaries = new_orders.select(
        *CALL_ORDER,
        "order_id",
        "discount_order_id",
        "line_sum",
        size("basket").cast("bigint").alias("n_lines")
    )
    return with_total(
        with_use_numbers(order_summaries, "discount_order_id", CALL_ORDER),
        discounts,
        col("ts"),
        col("use_no"),
    )
