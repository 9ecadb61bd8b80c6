"""Order status transitions and payments. An order can be closed only after it has been paid and delivered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    when,
)

from tillflow.functions.amounts import zero_if_null
from tillflow.functions.checks import (
    is_not_true,
    first_matching_case,
    holds,
    is_in_enum,
)
from tillflow.model.rules import CLOSED_STATUSES, ORDER_STATUSES
from tillflow.operators.changes import null_unless_accepted
from tillflow.operators.relational import CALL_ORDER, join_aggregate, with_claimed_flag
from tillflow.operators.timeline import Timeline, previous_non_null

# Bills in these statuses can no longer be paid. Any other status, including null, is payable.
VOID_BILL_STATUSES = ("canceled", "refunded")


def _summarize_bills(bills: DataFrame) -> DataFrame:
    """Return each order's bill count, with the ID and status flags of its first bill."""
    return bills.groupBy("order_id").agg(
        count("*").alias("n_bills"),
        F.min("bill_id").alias("bill_id"),
        min_by(is_in_enum("status", "paid"), "bill_id").alias("is_paid"),
        min_by(is_in_enum("status", *VOID_BILL_STATUSES), "bill_id").alias("is_void"),
    )


def _summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each order's delivery count and whether its first delivery has arrived."""
    has_arrived = min_by(col("delivered_date").isNotNull(), "delivery_id")
    return deliveries.groupBy("order_id").agg(
        count("*").alias("n_deliveries"), has_arrived.alias("has_arrived")
    )


def _get_stored_statuses(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", lower("status").alias("stored_status"))


def get_close_blocker() -> Column:
    """Return the reason an order cannot move to delivered or received, or null. A null bill status does not block."""
    return first_matching_case(
        no_bill=zero_if_null("n_bills") == 0,
        no_delivery=zero_if_null("n_deliveries") == 0,
        unpaid=~col("is_paid"),
        undelivered=~col("has_arrived"),
    )


def summarize_fulfilment(
    orders: DataFrame, bills: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each order's `stored_status`, bill and delivery counts, and any reason it cannot close (`obstacle`)."""
    joined_df = (
        _get_stored_statuses(orders)
        .join(_summarize_bills(bills), "order_id", "left")
        .join(_summarize_deliveries(deliveries), "order_id", "left")
    )
    count_columns = [
        zero_if_null(name).alias(name) for name in ("n_bills", "n_deliveries")
    ]
    return joined_df.select(
        "order_id",
        "stored_status",
        get_close_blocker().alias("obstacle"),
        *count_columns
    )


def audit_statuses(fulfilment_summary: DataFrame) -> DataFrame:
    """Find closed orders that fail the closing preconditions, and processing orders that are ready to close."""
    status = col("stored_status")
    blocker = col("obstacle")
    is_ready = (status == "processing") & blocker.isNull()
    finding = when(status.isin(*CLOSED_STATUSES), blocker).when(is_ready, "ready")
    findings = fulfilment_summary.select(
        "order_id",
        status.alias("status"),
        finding.alias("finding"),
        "n_bills",
        "n_deliveries",
    )
    return findings.where(col("finding").isNotNull())


def sequence_status_changes(calls: DataFrame) -> DataFrame:
    """Add `outcome`, `status_before` and `status_after` to calls that have `stored_status` and `obstacle` columns.

    A call's validity does not depend on the order's current status, so the status at any point in time is the one
    set by the most recent valid call.
    """
    requested_status = lower("status")
    previous_status = col("status_before")
    blocker = when(requested_status.isin(*CLOSED_STATUSES), col("obstacle"))
    error = first_matching_case(
        unknown_order=col("stored_status").isNull(),
        bad_status=is_not_true(requested_status.isin(*ORDER_STATUSES)),
    )
    accepted_status = when(error.isNull() & blocker.isNull(), requested_status)
    outcome = coalesce(
        error,
        first_matching_case(unchanged=requested_status == previous_status),
        blocker,
        lit("changed"),
    )
    return (
        Timeline.of(calls, ["order_id"], CALL_ORDER)
        .running(status_before=previous_non_null(accepted_status))
        .rows()
        .withColumn("status_before", coalesce(previous_status, "stored_status"))
        .withColumns(
            {
                "outcome": outcome,
                "status_after": coalesce(accepted_status, previous_status),
            }
        )
    )


def validate_status_changes(
    calls: DataFrame, fulfilment_summary: DataFrame
) -> DataFrame:
    """Validate and apply each order's status changes in sequence."""
    preconditions = fulfilment_summary.select("order_id", "stored_status", "obstacle")
    return sequence_status_changes(join_aggregate(calls, preconditions, "order_id"))


def get_final_statuses(changes: DataFrame) -> DataFrame:
    """Return each order's status after its last change."""
    return changes.groupBy("order_id").agg(
        max_by("status_after", struct(*CALL_ORDER)).alias("status")
    )


def get_payment_outcome() -> Column:
    """Return a payment's outcome based on the order's bills and whether it has an earlier payment (`claimed`)."""
    return first_matching_case(
        no_bill=zero_if_null("n_bills") == 0,
        multiple_bills=col("n_bills") > 1,
        not_payable=col("is_void"),
        already_paid=holds(col("is_paid")) | col("claimed"),
    ).otherwise("paid")


def validate_payments(
    calls: DataFrame, orders: DataFrame, bills: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add each payment's `outcome`, plus `bill_id`, `paid_date` and `order_result` for successful payments.

    The bill stays paid even if the order cannot move to received.
    """
    order_summary = (
        _summarize_bills(bills)
        .join(_get_stored_statuses(orders), "order_id", "left")
        .join(_summarize_deliveries(deliveries), "order_id", "left")
    )
    enriched_df = join_aggregate(
        with_claimed_flag(calls, ["order_id"], lit(True)), order_summary, "order_id"
    )
    order_result = first_matching_case(
        unknown_order=col("stored_status").isNull(),
        already_received=col("stored_status") == "received",
        no_delivery=col("n_deliveries").isNull(),
        undelivered=~col("has_arrived"),
    ).otherwise("received")
    validated_df = enriched_df.withColumns(
        {
            "outcome": get_payment_outcome(),
            "paid_date": col("ts"),
            "order_result": order_result,
        }
    )
    return validated_df.select(
        *calls.columns,
        "outcome",
        *null_unless_accepted("paid", "bill_id", "paid_date", "order_result")
    )
