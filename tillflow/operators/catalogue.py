"""Product catalogue operations: specification parsing, upserts in event order and point-in-time prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    length,
    max_by,
    posexplode_outer,
    reverse,
    struct,
    when,
)

from tillflow.functions.amounts import PRICE_TYPE
from tillflow.functions.checks import is_not_true, first_matching_case
from tillflow.functions.strict_json import parse_object_entries
from tillflow.model.policy import MAX_PRICE
from tillflow.model.rules import MAX_LENGTHS
from tillflow.operators.relational import CALL_ORDER, union_all, with_claimed_flag
from tillflow.operators.sizing import ensure_min_parallelism
from tillflow.operators.timeline import Timeline, latest

# Argument columns of the calls that modify the catalogue.
CHANGE_ARGUMENTS = ("product_id", "category_id", "amount", "product_args")

# Fields that `put_product` overwrites in addition to the price.
RECORD_FIELDS = ("product_name", "description", "category_id")


def explode_attributes(products: DataFrame) -> DataFrame:
    """Explode each product's JSON specification into one row per top-level key. Duplicate keys keep the last value."""
    details = ensure_min_parallelism(products.select("product_id", "detail"))
    entries = details.select(
        "product_id", reverse(parse_object_entries(col("detail"))).alias("entries")
    )
    exploded = entries.select(
        "product_id",
        col("entries.key").alias("keys"),
        posexplode_outer("entries").alias("at", "entry"),
    )
    return exploded.where(
        array_position("keys", col("entry.key")) == col("at") + 1
    ).select(
        "product_id",
        col("entry.key").alias("attribute"),
        col("entry.value").alias("attribute_value"),
    )


def parse_changes(calls: DataFrame) -> DataFrame:
    """Parse upserts and price changes into catalogue columns, with any row-level validation error in `flaw`."""
    is_upsert = col("op") == "put_product"
    validation_error = first_matching_case(
        missing_product=col("product_id").isNull(),
        bad_price=is_not_true(col("amount").between(0, MAX_PRICE)),
        missing_value=is_upsert
        & (col("category_id").isNull() | col("product_name").isNull()),
        too_long=is_upsert
        & (length("product_name") > MAX_LENGTHS["products"]["product_name"]),
    )
    flattened = calls.select("*", "product_args.*").withColumns(
        {"flaw": validation_error, "price": col("amount").try_cast(PRICE_TYPE)}
    )
    return flattened.drop("product_args", "amount")


def validate_changes(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Add each call's `outcome`. A price change requires a product that already exists or was upserted earlier."""
    changes = parse_changes(calls)
    is_upsert = col("op") == "put_product"
    flagged = with_claimed_flag(
        changes, ["product_id"], is_upsert & col("flaw").isNull(), products
    )
    outcome = coalesce(
        "flaw",
        first_matching_case(unknown_product=~is_upsert & ~col("claimed")).otherwise(
            "applied"
        ),
    )
    return flagged.withColumn("outcome", outcome).drop("flaw", "claimed")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each product's `new_price` from its latest change and `record` from its latest upsert, if any."""
    sort_key = struct(*CALL_ORDER)
    return changes.groupBy("product_id").agg(
        max_by("price", sort_key).alias("new_price"),
        max_by(
            struct(*RECORD_FIELDS), when(col("op") == "put_product", sort_key)
        ).alias("record"),
    )


def merge(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert accepted changes into the catalogue and add each product's `effect`. Specifications are preserved."""
    record = coalesce("record", struct(*RECORD_FIELDS))
    price = coalesce("new_price", "price")
    is_unchanged = (record == struct(*RECORD_FIELDS)) & (price == col("price"))
    effect = first_matching_case(
        inserted=col("price").isNull(), kept=is_unchanged
    ).otherwise("updated")
    values = {name: record[name] for name in RECORD_FIELDS} | {
        "price": price,
        "effect": effect,
    }
    merged = products.join(
        get_latest_changes(changes), "product_id", "full"
    ).withColumns(values)
    return merged.select(*products.columns, "effect")


def with_effective_price(requests: DataFrame, price_calls: DataFrame) -> DataFrame:
    """Set each request's `price` from its product's latest valid price change as of the request time, if any."""
    changes = price_calls.where(
        col("product_id").isNotNull() & col("amount").between(0, MAX_PRICE)
    )
    changes = changes.select(
        "product_id", *CALL_ORDER, col("amount").cast(PRICE_TYPE).alias("new_price")
    )
    # Price changes have a null `request_id`, so they sort before requests with the same timestamp.
    timeline = Timeline.of(
        union_all([requests, changes]), ["product_id"], ["ts", "request_id", "call_id"]
    )
    priced = (
        timeline.running(in_force=latest(col("new_price")))
        .rows()
        .where(col("call_id").isNull())
    )
    return priced.withColumn("price", coalesce("in_force", "price")).select(
        requests.columns
    )
