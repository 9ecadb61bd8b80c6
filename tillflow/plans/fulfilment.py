"""Order fulfilment jobs: bills, deliveries, payments, status changes and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.operators import fulfilment, intake
from tillflow.operators.changes import (
    accepted,
    align_to_schema,
    null_unless_accepted,
    get_rejected_calls,
    get_updated_rows,
    with_new_ids,
)
from tillflow.operators.discounts import increment_usage_counters, with_use_numbers
from tillflow.operators.relational import CALL_ORDER
from tillflow.operators.views import entries
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import Shop, mark_applied, open_shop
from tillflow.sources.snapshots import Append, Upsert


def append_bills(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert bills from JSON rows, with defaults, validation, unique transaction ids and new ids."""
    shop = open_shop(spark, input_dir)
    bills = intake.parse_bills(shop.new_calls("insert_bill", "order_id", "body"))
    validated = intake.validate_bills(
        materialize(bills), shop["shop_orders"], shop["bills"]
    )
    validated = with_new_ids(validated, "inserted", shop["bills"])
    output_columns = null_unless_accepted(
        "inserted",
        "bill_id",
        "transaction_id",
        "create_date",
        "due_date",
        "status",
        "payment_method",
    )
    return shop.publish(
        output_dir,
        bills=Append(align_to_schema(shop["bills"], accepted(validated, "inserted"))),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "inserted"),
        outcomes=validated.select("call_id", "outcome", *output_columns),
    )["outcomes"]


def append_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert deliveries from JSON rows, with defaults, validation and new ids, and update discount usage counters."""
    shop = open_shop(spark, input_dir)
    deliveries = intake.parse_deliveries(
        shop.new_calls("insert_delivery", "order_id", "discount_id", "body")
    )
    validated = intake.validate_deliveries(
        deliveries, shop["shop_orders"], shop["discounts"]
    )
    validated = with_new_ids(validated, "inserted", shop["deliveries"])
    inserted = accepted(validated, "inserted")
    usage_counters = (
        with_use_numbers(inserted, "delivery_discount", CALL_ORDER)
        .join(shop["discounts"], col("delivery_discount") == col("discount_id"))
        .select("call_id", (col("usagecount") + col("use_no")).alias("usagecount"))
    )
    output_columns = null_unless_accepted(
        "inserted", "delivery_id", "carrier", "estimated_date", "price_delivery"
    )
    return shop.publish(
        output_dir,
        deliveries=Append(align_to_schema(shop["deliveries"], inserted)),
        discounts=Upsert(
            increment_usage_counters(shop["discounts"], inserted, "delivery_discount"),
            ["discount_id"],
        ),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "inserted"),
        outcomes=validated.select("call_id", "outcome", *output_columns).join(
            usage_counters, "call_id", "left"
        ),
    )["outcomes"]


def _lookup_order_records(shop: Shop, calls: DataFrame) -> list[DataFrame]:
    """Return the orders referenced by the calls, along with their bills and deliveries."""
    order_ids = materialize(calls.select("order_id").distinct())
    return [
        shop[table].join(order_ids, "order_id", "left_semi")
        for table in ("shop_orders", "bills", "deliveries")
    ]


def complete_payments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process payment requests: mark the bill as paid, and its order as received if the delivery allows it."""
    shop = open_shop(spark, input_dir)
    calls = shop.new_calls("complete_payment", "order_id")
    validated = materialize(
        fulfilment.validate_payments(calls, *_lookup_order_records(shop, calls))
    )
    paid_bills = accepted(validated, "paid").select(
        "bill_id", lit("paid").alias("status"), "paid_date"
    )
    received_orders = validated.where(col("order_result") == "received").select(
        "order_id", lit("received").alias("status")
    )
    return shop.publish(
        output_dir,
        bills=Upsert(get_updated_rows(shop["bills"], paid_bills), ["bill_id"]),
        shop_orders=Upsert(
            get_updated_rows(shop["shop_orders"], received_orders), ["order_id"]
        ),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "paid"),
        outcomes=validated.select(
            "call_id", "outcome", "bill_id", "paid_date", "order_result"
        ),
    )["outcomes"]


def update_order_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply status changes in sequence. An order can only be closed once it is paid and delivered."""
    shop = open_shop(spark, input_dir)
    calls = shop.new_calls("set_status", "order_id", "status")
    fulfilment_summary = fulfilment.summarize_fulfilment(
        *_lookup_order_records(shop, calls)
    )
    validated = materialize(
        fulfilment.validate_status_changes(calls, fulfilment_summary)
    )
    statuses = fulfilment.get_final_statuses(accepted(validated, "changed"))
    return shop.publish(
        output_dir,
        shop_orders=Upsert(
            get_updated_rows(shop["shop_orders"], statuses), ["order_id"]
        ),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "changed", "unchanged"),
        outcomes=validated.select(
            "call_id", "order_id", "outcome", "status_before", "status_after"
        ),
    )["outcomes"]


def order_status_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find closed orders that are unpaid or undelivered, and open orders that are ready to close."""
    shop = open_shop(spark, input_dir)
    return fulfilment.audit_statuses(
        fulfilment.summarize_fulfilment(
            shop["shop_orders"], shop["bills"], shop["deliveries"]
        )
    )


def accept_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new reviews: one per customer and product, and only from customers who received the product."""
    shop = open_shop(spark, input_dir)
    existing_entries = shop["customer_products"]
    calls = shop.new_calls("add_review", "user_id", "product_id", "rating", "body")
    validated = intake.validate_reviews(
        calls,
        entries(existing_entries, "review"),
        shop["shop_orders"],
        shop["order_detail"],
    )
    validated = with_new_ids(validated, "accepted", existing_entries)
    return shop.publish(
        output_dir,
        customer_products=Append(
            align_to_schema(
                existing_entries,
                intake.build_review_entries(accepted(validated, "accepted")),
            )
        ),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "accepted"),
        outcomes=validated.select(
            "call_id", "customer_id", "product_id", "rating", "outcome"
        ),
    )["outcomes"]
