"""Ingestion of bills, deliveries and reviews: parsing, default values and validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, length, lit, lower, when

from tillflow.functions.amounts import PRICE_TYPE
from tillflow.functions.checks import (
    any_of,
    first_matching_case,
    is_out_of_range,
    normalize_enum,
)
from tillflow.functions.clock import parse_date, parse_timestamp
from tillflow.functions.strict_json import (
    as_number,
    as_string,
    has_value,
    is_omitted,
    parse_object_members,
)
from tillflow.model import rules
from tillflow.model.policy import MAX_PRICE
from tillflow.operators.orders import join_order_lines
from tillflow.operators.relational import (
    join_aggregate,
    with_claimed_flag,
    with_exists_flag,
)
from tillflow.sources.scratch import materialize


def _get_json_field(name: str) -> Column:
    return col("_members")[name]


def _parse_text_field(table: str, name: str) -> Column:
    text = as_string(_get_json_field(name))
    return when(length(text) <= rules.MAX_LENGTHS[table][name], text)


def _parse_enum_field(table: str, name: str) -> Column:
    """Parse an enum field. The default applies to an omitted field, but not to an explicit null."""
    value = normalize_enum(as_string(_get_json_field(name)), rules.ENUMS[table][name])
    return when(
        is_omitted(_get_json_field(name)), lit(rules.DEFAULTS[table].get(name))
    ).otherwise(value)


def _parse_body(
    calls: DataFrame, required: dict[str, Column], optional: dict[str, Column]
) -> DataFrame:
    """Replace `body` with parsed columns and an error code (`flaw`). Non-null fields that parse to null are invalid."""
    columns = required | optional
    error = first_matching_case(
        bad_json=col("_members").isNull(),
        missing_value=any_of(~has_value(_get_json_field(name)) for name in required),
        bad_value=any_of(
            has_value(_get_json_field(name)) & col(name).isNull() for name in columns
        ),
    )
    parsed_df = calls.withColumn(
        "_members", parse_object_members(col("body"), list(columns))
    ).withColumns(columns)
    return parsed_df.withColumn("flaw", error).drop("_members", "body")


def parse_bills(calls: DataFrame) -> DataFrame:
    """Parse each call's JSON body into bill columns, recording any parse error in `flaw`."""
    required = {
        "transaction_id": _parse_text_field("bills", "transaction_id"),
        "due_date": parse_timestamp(as_string(_get_json_field("due_date"))),
    }
    optional = {
        "status": _parse_enum_field("bills", "status"),
        "payment_method": _parse_enum_field("bills", "payment_method"),
    }
    return _parse_body(calls, required, optional).withColumn("create_date", col("ts"))


def validate_bills(
    bills: DataFrame, orders: DataFrame, existing_bills: DataFrame
) -> DataFrame:
    """Add an `outcome` to each bill from `parse_bills`. Transaction IDs must be unique, ignoring case."""
    transaction_key = lower("transaction_id").alias("transaction")
    error = coalesce("flaw", first_matching_case(unknown_order=~col("known_order")))
    flagged_df = with_exists_flag(bills, "order_id", orders, "known_order").select(
        "*", transaction_key
    )
    flagged_df = with_claimed_flag(
        flagged_df,
        ["transaction"],
        error.isNull(),
        existing_bills.select(transaction_key),
    )
    outcome = coalesce(
        error, first_matching_case(duplicate=col("claimed")).otherwise("inserted")
    )
    return flagged_df.select(*bills.columns, outcome.alias("outcome")).drop("flaw")


def parse_deliveries(calls: DataFrame) -> DataFrame:
    """Parse each call's JSON body into delivery columns, recording any parse error in `flaw`."""
    fee = as_number(_get_json_field("price_delivery"))
    required = {
        "shipping_address": _parse_text_field("deliveries", "shipping_address"),
        "price_delivery": when(fee.between(0, MAX_PRICE), fee.try_cast(PRICE_TYPE)),
    }
    optional = {
        "carrier": _parse_enum_field("deliveries", "carrier"),
        "estimated_date": parse_date(as_string(_get_json_field("estimated_date"))),
    }
    return _parse_body(calls, required, optional).withColumnRenamed(
        "discount_id", "delivery_discount"
    )


def get_delivery_outcome() -> Column:
    """Return a delivery's outcome based on its parse error and foreign key lookup flags."""
    unknown_discount = col("delivery_discount").isNotNull() & ~col("known_discount")
    foreign_key_error = first_matching_case(
        unknown_order=~col("known_order"), unknown_discount=unknown_discount
    )
    return coalesce("flaw", foreign_key_error.otherwise("inserted"))


def validate_deliveries(
    deliveries: DataFrame, orders: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Add an `outcome` to each delivery from `parse_deliveries`."""
    flagged_df = with_exists_flag(deliveries, "order_id", orders, "known_order")
    flagged_df = with_exists_flag(
        flagged_df, "delivery_discount", discounts, "known_discount"
    )
    return flagged_df.select(
        *deliveries.columns, get_delivery_outcome().alias("outcome")
    ).drop("flaw")


def get_review_error() -> Column:
    """Return a review's rejection reason based on `has_bought` and `rating`, or null if it is valid."""
    bad_rating = is_out_of_range(
        col("rating"), rules.RANGES["customer_products"]["rating"]
    )
    return first_matching_case(not_purchased=~col("has_bought"), bad_rating=bad_rating)


def validate_reviews(
    calls: DataFrame, existing_reviews: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add each review's `outcome`. A customer can review a product only once, and only if they have received it."""
    review_key = ["customer_id", "product_id"]
    calls = calls.withColumnRenamed("user_id", "customer_id")
    received_lines = join_order_lines(orders, lines, *rules.CLOSED_STATUSES)
    reviewed_lines = join_aggregate(
        received_lines, calls.select(*review_key).distinct(), review_key, "left_semi"
    )
    purchases = reviewed_lines.groupBy(*review_key).agg(count("*").alias("n_lines"))
    flagged_df = join_aggregate(calls, purchases, review_key).withColumn(
        "has_bought", col("n_lines").isNotNull()
    )
    flagged_df = with_claimed_flag(
        materialize(flagged_df),
        review_key,
        get_review_error().isNull(),
        existing_reviews,
    )
    outcome = coalesce(
        get_review_error(),
        first_matching_case(duplicate=col("claimed")).otherwise("accepted"),
    )
    return flagged_df.select(*calls.columns, outcome.alias("outcome"))


def build_review_entries(reviews: DataFrame) -> DataFrame:
    """Map accepted reviews to the columns of the customer_products table."""
    return reviews.withColumns(
        {"kind": lit("review"), "content": col("body"), "entry_date": col("ts")}
    )
