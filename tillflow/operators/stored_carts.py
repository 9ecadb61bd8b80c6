"""Upserts and document representation for stored carts, which are persisted in the database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
)

from tillflow.functions.amounts import to_money, zero_if_null
from tillflow.functions.checks import is_not_true, first_matching_case
from tillflow.operators.accounts import get_customer_ids
from tillflow.operators.changes import assign_ids, get_updated_rows
from tillflow.operators.live_carts import ITEM_KEY
from tillflow.operators.relational import (
    REQUEST_ORDER,
    join_aggregate,
    union_all,
    with_exists_flag,
)
from tillflow.operators.timeline import Timeline, previous_non_null
from tillflow.operators.views import entries

CART_ITEMS_TYPE = """
    array<struct<product_id: bigint, name: string, price: decimal(10,2), quantity: int, total: decimal(38,2)>>"""


def get_cart_lines(customer_products: DataFrame) -> DataFrame:
    """Aggregate stored cart entries by customer and product, with the total `quantity` and latest `entry_date`."""
    grouped = entries(customer_products, "cart").groupBy(*ITEM_KEY)
    return grouped.agg(
        F.sum("quantity").alias("quantity"), F.max("entry_date").alias("entry_date")
    )


def get_addition_outcome() -> Column:
    """Derive an add-to-cart call's outcome from its quantity and foreign key flags. Stock isn't checked."""
    return first_matching_case(
        bad_quantity=is_not_true(col("quantity") > 0),
        unknown_customer=~col("known_customer"),
        unknown_product=~col("known_product"),
    ).otherwise("accepted")


def validate_additions(
    calls: DataFrame, accounts: DataFrame, products: DataFrame
) -> DataFrame:
    """Validate add-to-cart calls and add an `outcome` column."""
    calls = calls.withColumnRenamed("user_id", "customer_id")
    flagged = with_exists_flag(
        calls, "customer_id", get_customer_ids(accounts), "known_customer"
    )
    flagged = with_exists_flag(flagged, "product_id", products, "known_product")
    return flagged.select(*calls.columns, get_addition_outcome().alias("outcome"))


def _join_stored_lines(df: DataFrame, stored_lines: DataFrame) -> DataFrame:
    joined = join_aggregate(
        df, stored_lines.select(*ITEM_KEY, struct("quantity").alias("stored")), ITEM_KEY
    )
    return joined.withColumn(
        "effect",
        first_matching_case(inserted=col("stored").isNull()).otherwise("updated"),
    )


def increment_quantities(additions: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Increment stored quantities by the accepted additions and return the changed cart lines."""
    totals = additions.groupBy(*ITEM_KEY).agg(
        F.sum("quantity").alias("added"), F.max("ts").alias("entry_date")
    )
    quantity = col("added") + zero_if_null("stored.quantity")
    return _join_stored_lines(totals, stored_lines).select(
        *ITEM_KEY, quantity.alias("quantity"), "entry_date", "effect"
    )


def overwrite_quantities(writes: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Apply `quantity` overwrites and return the changed cart lines. No-op writes don't advance `entry_date`."""
    with_previous = (
        Timeline.of(writes, ITEM_KEY, REQUEST_ORDER)
        .running(earlier=previous_non_null(col("quantity")))
        .rows()
    )
    is_changed = ~col("quantity").eqNullSafe(coalesce("earlier", "stored.quantity"))
    changes_by_item = (
        _join_stored_lines(with_previous, stored_lines)
        .where(is_changed)
        .groupBy(*ITEM_KEY, "effect")
    )
    return changes_by_item.agg(
        max_by("quantity", struct(*REQUEST_ORDER)).alias("quantity"),
        F.max("ts").alias("entry_date"),
    )


def build_cart_entries(
    customer_products: DataFrame, changed_lines: DataFrame
) -> DataFrame:
    """Convert changed cart lines to customer_products rows, assigning the next entry IDs to inserts."""
    changed_lines = changed_lines.withColumn("kind", lit("cart"))
    is_new = col("effect") == "inserted"
    updated = get_updated_rows(
        customer_products,
        changed_lines.where(~is_new).drop("effect"),
        ["kind", *ITEM_KEY],
    )
    inserted = assign_ids(
        changed_lines.where(is_new).drop("effect"),
        customer_products,
        ["entry_date", *ITEM_KEY],
    )
    return union_all([updated, inserted])


def get_cart_contents(customer_products: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each customer's stored cart into an `items` array at current prices, dropping unknown products."""
    total = to_money(col("price") * col("quantity")).alias("total")
    item = struct(
        "product_id", col("product_name").alias("name"), "price", "quantity", total
    )
    priced_lines = entries(customer_products, "cart").join(products, "product_id")
    return priced_lines.groupBy("customer_id").agg(
        sort_array(collect_list(item)).alias("items")
    )
