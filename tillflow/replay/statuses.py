"""Replay payments, status changes and reviews. In this module, `order_id` and `customer_id` hold handles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, min_by, when

from tillflow.functions.amounts import sum_or_zero
from tillflow.functions.checks import first_matching_case, holds, is_in_enum
from tillflow.model.rules import CLOSED_STATUSES
from tillflow.operators import fulfilment
from tillflow.operators.changes import accepted
from tillflow.operators.intake import get_review_error
from tillflow.operators.relational import (
    get_top_n_per_group,
    union_all,
    with_claimed_flag,
)
from tillflow.operators.sieve import BloomFilter, filter_by_keys
from tillflow.operators.timeline import Timeline, running_sum
from tillflow.replay.ledger import Ledger, build_id_key
from tillflow.sources.scratch import materialize


def build_order_summaries(
    orders: DataFrame, bills: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Summarize each order's initial status, first bill and first delivery.

    Also includes the turns of its first two bills and its first delivery.
    """
    is_first = col("position") == 1

    def get_first_bill_value(value: Column) -> Column:
        return F.max(when(is_first, value))

    billing = (
        get_top_n_per_group(bills, ["order_id"], ["bill_id"], 2)
        .groupBy("order_id")
        .agg(
            get_first_bill_value(col("bill_id")).alias("bill_id"),
            get_first_bill_value(is_in_enum("status", "paid")).alias("is_paid"),
            get_first_bill_value(
                is_in_enum("status", *fulfilment.VOID_BILL_STATUSES)
            ).alias("is_void"),
            get_first_bill_value(col("turn")).alias("billed_at"),
            F.max(when(~is_first, col("turn"))).alias("billed_again_at"),
        )
    )
    shipping = deliveries.groupBy("order_id").agg(
        F.min("turn").alias("shipped_at"),
        min_by(col("delivered_date").isNotNull(), "delivery_id").alias("has_arrived"),
    )
    statuses = orders.select("order_id", lower("status").alias("stored_status"))
    return statuses.join(billing, "order_id", "left").join(shipping, "order_id", "left")


def _with_order_summary(calls: DataFrame, order_summaries: DataFrame) -> DataFrame:
    """Join each call to its order summary, adding bill (max 2) and delivery (max 1) counts as of its turn."""

    def count_if_earlier(turn_col: str) -> Column:
        return holds(col(turn_col) < col("turn")).cast("int")

    counts = {
        "n_bills": count_if_earlier("billed_at") + count_if_earlier("billed_again_at"),
        "n_deliveries": count_if_earlier("shipped_at"),
    }
    return calls.join(order_summaries, "order_id", "left").withColumns(counts)


def evaluate_payments(calls: DataFrame, order_summaries: DataFrame) -> DataFrame:
    """Add each payment's `outcome`. The first payment made while an order has exactly one bill pays it, if payable."""
    enriched = with_claimed_flag(
        _with_order_summary(calls, order_summaries), ["order_id"], col("n_bills") == 1
    )
    return enriched.select(
        *calls.columns, "bill_id", fulfilment.get_payment_outcome().alias("outcome")
    )


def evaluate_status_changes(
    calls: DataFrame, payments: DataFrame, order_summaries: DataFrame
) -> DataFrame:
    """Apply status changes in sequence, treating each successful payment as a change to `received`."""
    successful_payments = accepted(payments, "paid")
    changes = union_all(
        [
            calls,
            successful_payments.withColumn("status", lit("received")).select(
                calls.columns
            ),
        ]
    )
    changes = _with_order_summary(changes, order_summaries).join(
        successful_payments.select("order_id", col("turn").alias("paid_at")),
        "order_id",
        "left",
    )
    is_paid = when(col("paid_at") <= col("turn"), True).otherwise(col("is_paid"))
    changes_with_blockers = changes.withColumn("is_paid", is_paid).withColumn(
        "obstacle", fulfilment.get_close_blocker()
    )
    return fulfilment.sequence_status_changes(
        changes_with_blockers.select(*calls.columns, "stored_status", "obstacle")
    )


def _get_closed_status_deltas(
    orders: DataFrame, status_changes: DataFrame, order_deletes: DataFrame
) -> DataFrame:
    """Return each turn (`at`) when an order enters (`closed` is 1) or leaves (-1) the closed state."""

    def closed_indicator(status_col: str) -> Column:
        return is_in_enum(status_col, *CLOSED_STATUSES).cast("bigint")

    deltas = orders.select("order_id", "turn", closed_indicator("status")).union(
        accepted(status_changes, "changed").select(
            "order_id",
            "turn",
            closed_indicator("status_after") - closed_indicator("status_before"),
        )
    )
    deltas = deltas.toDF("order_id", "at", "closed")
    delete_reversals = (
        deltas.groupBy("order_id")
        .agg((-F.sum("closed")).alias("closed"))
        .join(order_deletes.toDF("order_id", "at"), "order_id")
    )
    return deltas.unionByName(delete_reversals).where(col("closed") != 0)


def compute_received_line_deltas(
    line_deltas: DataFrame, closed_deltas: DataFrame
) -> DataFrame:
    """Return the nonzero changes in received lines (lines * closed) per order, product and `turn`, as `received`.

    Both factors are running sums over one timeline, which avoids a many-to-many join between an order's line changes
    and status changes.
    """
    group_keys = ["order_id", "customer_id", "product_id"]
    item_closed_deltas = (
        line_deltas.select(group_keys)
        .distinct()
        .join(closed_deltas.withColumnRenamed("at", "turn"), "order_id")
    )
    agg_exprs = (sum_or_zero(col(name)).alias(name) for name in ("lines", "closed"))
    deltas = materialize(
        union_all([line_deltas, item_closed_deltas])
        .groupBy(*group_keys, "turn")
        .agg(*agg_exprs)
    )
    line_delta, closed_delta, n_lines, is_closed = map(
        col, ("lines", "closed", "n_lines", "is_closed")
    )
    timeline = Timeline.of(deltas, group_keys, ["turn"]).running(
        n_lines=running_sum(line_delta), is_closed=running_sum(closed_delta)
    )
    received_delta = n_lines * is_closed - (n_lines - line_delta) * (
        is_closed - closed_delta
    )
    return (
        timeline.rows()
        .where(received_delta != 0)
        .select(*group_keys, "turn", received_delta.alias("received"))
    )


def evaluate_reviews(
    calls: DataFrame,
    reviews: DataFrame,
    orders: DataFrame,
    status_changes: DataFrame,
    order_deletes: DataFrame,
    line_deltas: DataFrame,
) -> DataFrame:
    """Add each review's `outcome`, based on the products the reviewer had received as of its turn.

    A customer's received line count for a product is the sum of lines * closed over their orders.
    """
    ledger = Ledger()
    review_keys = calls.select(
        "customer_id", col("product_tenure").alias("product_id")
    ).distinct()
    reviewer_order_filter = BloomFilter.of(
        BloomFilter.of(calls.select("customer_id")).sift(orders).select("order_id")
    )
    orders = reviewer_order_filter.sift(orders)
    customer_line_deltas = reviewer_order_filter.sift(line_deltas).join(
        orders.select("order_id", "customer_id"), "order_id"
    )
    closed_deltas = _get_closed_status_deltas(orders, status_changes, order_deletes)
    received_deltas = compute_received_line_deltas(
        materialize(filter_by_keys(customer_line_deltas, review_keys)), closed_deltas
    )
    received_fact = ledger.fact(
        build_id_key("received", "customer_id", "product_id"), count=col("received")
    )
    facts = ledger.condense(ledger.record(received_deltas, received_fact))
    enriched = ledger.look_up(
        calls,
        facts,
        {"received": build_id_key("received", "customer_id", "product_tenure")},
    )
    flagged = enriched.withColumn("has_bought", holds(col("received.count") > 0))
    flagged = with_claimed_flag(
        flagged, ["customer_id", "product_id"], get_review_error().isNull(), reviews
    )
    outcome = coalesce(
        get_review_error(),
        first_matching_case(duplicate=col("claimed")).otherwise("accepted"),
    )
    return flagged.select(*calls.columns, outcome.alias("outcome"))
