"""Process line inserts, updates and deletes on existing orders, and identify the affected orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    max_by,
    struct,
    when,
)

from tillflow.functions.amounts import zero_if_null, sum_or_zero
from tillflow.functions.checks import is_not_true, first_matching_case
from tillflow.operators.pricing import price_lines
from tillflow.operators.relational import (
    CALL_ORDER,
    union_all,
    with_claimed_flag,
    with_exists_flag,
)
from tillflow.operators.timeline import Timeline, previous_non_null


def get_line_error() -> Column:
    """Return a line insert's validation error, or null if valid. Requires the foreign key existence flags."""
    return first_matching_case(
        bad_quantity=is_not_true(col("quantity") > 0),
        unknown_order=~col("known_order"),
        unknown_product=col("product_id").isNotNull() & ~col("known_product"),
        unknown_discount=col("discount_product_id").isNotNull()
        & ~col("known_discount"),
    )


def validate_inserts(
    calls: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    discounts: DataFrame,
) -> DataFrame:
    """Add each insert's `outcome` and prices. A product may appear on only one line per order."""
    calls = calls.withColumnRenamed("discount_id", "discount_product_id")
    flagged = with_exists_flag(calls, "order_id", orders, "known_order")
    flagged = with_exists_flag(flagged, "product_id", products, "known_product")
    flagged = with_exists_flag(
        flagged, "discount_product_id", discounts, "known_discount"
    )
    flagged = with_claimed_flag(
        flagged, ["order_id", "product_id"], get_line_error().isNull(), lines
    )
    outcome = coalesce(
        get_line_error(),
        first_matching_case(duplicate=col("claimed")).otherwise("inserted"),
    )
    return price_lines(
        flagged.select(*calls.columns, outcome.alias("outcome")),
        products,
        discounts,
        col("ts"),
    )


def get_affected_orders(changes: DataFrame) -> DataFrame:
    """Return each order's change count and latest change time (`changed_at`)."""
    return changes.groupBy("order_id").agg(
        F.max("ts").alias("changed_at"), count("*").alias("n_changes")
    )


def get_valid_updates(
    calls: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return updates whose line and target order exist, with the line's original order as `stored_order_id`."""
    stored_lines = lines.select("line_id", col("order_id").alias("stored_order_id"))
    return calls.join(orders, "order_id", "left_semi").join(stored_lines, "line_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest order ID and subtotal for each updated line, without repricing."""
    new_values = struct("order_id", col("amount").alias("subtotal"))
    return (
        updates.groupBy("line_id")
        .agg(max_by(new_values, struct(*CALL_ORDER)).alias("final"))
        .select("line_id", "final.*")
    )


def get_orders_affected_by_updates(updates: DataFrame) -> DataFrame:
    """Return the affected orders, counting both the source and target order of each update."""
    moves = (
        Timeline.of(updates, ["line_id"], CALL_ORDER)
        .running(earlier=previous_non_null(col("order_id")))
        .rows()
    )
    order_ids = array("order_id", coalesce("earlier", "stored_order_id"))
    return get_affected_orders(moves.select(explode(order_ids).alias("order_id"), "ts"))


def get_deleted_lines(calls: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each existing line targeted by a delete, with its order ID and the earliest delete's `ts`."""
    return (
        calls.groupBy("line_id")
        .agg(F.min("ts").alias("ts"))
        .join(lines.select("line_id", "order_id"), "line_id")
    )


def line_edits(
    calls: DataFrame, orders: DataFrame, products: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Return inserts, updates and deletes that are valid in isolation, with the `order_id` and `subtotal` they set."""
    calls = calls.where(col("line_id").isNotNull())
    op = col("op")
    matched_calls = calls.join(orders, "order_id", "left_semi").withColumnRenamed(
        "discount_id", "discount_product_id"
    )
    inserts = matched_calls.where((op == "insert_line") & (col("quantity") > 0))
    inserts = price_lines(inserts, products, discounts, col("ts"))
    updates = matched_calls.where(op == "update_line").withColumnRenamed(
        "amount", "subtotal"
    )
    edits = union_all(
        [inserts, updates, calls.where(op == "delete_line").drop("order_id")]
    )
    return edits.select("line_id", *CALL_ORDER, "op", "order_id", "subtotal")


def compute_order_deltas(edits: DataFrame, lines: DataFrame) -> DataFrame:
    """Replay each line's edits and return the net subtotal `change` and `changed_at` per line and order.

    An insert applies only if the line doesn't exist, and an update or delete only if it does.
    """
    op = col("op")
    line_values = struct("order_id", "subtotal")
    edits = edits.join(
        lines.select("line_id", line_values.alias("stored")), "line_id", "left"
    )
    exists_after = when(op != "update_line", op == "insert_line")
    exists_before = coalesce("left_present", col("stored").isNotNull())
    applied_edits = (
        Timeline.of(edits, ["line_id"], CALL_ORDER)
        .running(left_present=previous_non_null(exists_after))
        .transform(lambda df: df.where(exists_before != (op == "insert_line")))
        .running(earlier=previous_non_null(line_values))
        .rows()
    )
    old_values = coalesce("earlier", "stored")
    delta_pair = array(
        struct(
            old_values["order_id"].alias("order_id"),
            (-zero_if_null(old_values["subtotal"])).alias("change"),
        ),
        struct("order_id", zero_if_null("subtotal").alias("change")),
    )
    deltas = applied_edits.select("line_id", "ts", inline(delta_pair)).where(
        col("order_id").isNotNull()
    )
    return deltas.groupBy("line_id", "order_id").agg(
        sum_or_zero("change").alias("change"), F.max("ts").alias("changed_at")
    )
