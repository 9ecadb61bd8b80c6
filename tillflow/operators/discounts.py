"""Discount code eligibility, discount amounts and usage counting.

A code's discount is a flat `max_discount`, even if that is null or exceeds the amount it is applied to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from tillflow.functions.amounts import PRICE_TYPE, zero_if_null
from tillflow.functions.checks import is_in_enum
from tillflow.model.rules import CATEGORY_CODE, DELIVERY_CODE, ORDER_CODE
from tillflow.operators.timeline import Timeline, running_count

# Temporary struct column for the joined discount code, and the fields needed to evaluate it.
_CODE_COLUMN = "_code"
_TERM_COLUMNS = (
    "start_date",
    "end_date",
    "min_value_apply",
    "max_discount",
    "category_id",
    "usagecount",
    "usagelimit",
)


def _is_redeemable() -> Column:
    return col("is_active") & (col("usagecount") < col("usagelimit"))


def get_usable_codes(discounts: DataFrame, as_of: Column) -> DataFrame:
    """Return the codes that are active, valid at `as_of` and below their usage limit, with `uses_left` added."""
    usable_codes = discounts.where(
        _is_redeemable() & as_of.between(col("start_date"), col("end_date"))
    )
    return usable_codes.withColumn("uses_left", col("usagelimit") - col("usagecount"))


def _with_discount(
    df: DataFrame,
    discounts: DataFrame,
    code_type: str,
    code_column: str,
    is_eligible: Column,
) -> DataFrame:
    codes = discounts.where(_is_redeemable() & is_in_enum("type_discount", code_type))
    codes = codes.select(
        col("discount_id").alias(code_column),
        struct(*_TERM_COLUMNS).alias(_CODE_COLUMN),
    )
    discount_amount = when(is_eligible, col(_CODE_COLUMN)["max_discount"]).otherwise(
        lit(0).cast(PRICE_TYPE)
    )
    return df.join(codes, code_column, "left").select(
        *df.columns, discount_amount.alias("discount_amount")
    )


def _is_applicable(
    amount: Column, as_of: Column, pending_uses: Column | int = 0
) -> Column:
    code = col(_CODE_COLUMN)
    below_limit = code["usagecount"] < code["usagelimit"] - pending_uses
    return (
        as_of.between(code["start_date"], code["end_date"])
        & (code["min_value_apply"] <= amount)
        & below_limit
    )


def with_order_discount(
    orders: DataFrame,
    discounts: DataFrame,
    amount: Column,
    as_of: Column,
    pending_uses: Column | int = 0,
) -> DataFrame:
    """Add `discount_amount` from the order's discount code.

    `pending_uses` is the number of uses not yet reflected in the stored counter. This includes a new order's own
    use, which is counted before the order is priced.
    """
    return _with_discount(
        orders,
        discounts,
        ORDER_CODE,
        "discount_order_id",
        _is_applicable(amount, as_of, pending_uses),
    )


def with_line_discount(
    lines: DataFrame,
    discounts: DataFrame,
    amount: Column,
    as_of: Column,
    pending_uses: Column | int = 0,
) -> DataFrame:
    """Add `discount_amount` from the line's discount code, which must match the line's `category_id`."""
    is_eligible = _is_applicable(amount, as_of, pending_uses) & (
        col(_CODE_COLUMN)["category_id"] == col("category_id")
    )
    return _with_discount(
        lines, discounts, CATEGORY_CODE, "discount_product_id", is_eligible
    )


def with_delivery_discount(
    deliveries: DataFrame, discounts: DataFrame, as_of: Column
) -> DataFrame:
    """Add `discount_amount` from the delivery's code. The minimum amount applies to the fee, not the order total."""
    is_eligible = _is_applicable(col("price_delivery"), as_of)
    return _with_discount(
        deliveries, discounts, DELIVERY_CODE, "delivery_discount", is_eligible
    )


def with_usage_count(
    discounts: DataFrame, usage_df: DataFrame, code_column: str, count_column: str
) -> DataFrame:
    """Add `count_column`, the number of rows in `usage_df` that reference each code, including invalid uses."""
    usage_counts = usage_df.groupBy(col(code_column).alias("discount_id")).agg(
        count("*").alias(count_column)
    )
    return discounts.join(usage_counts, "discount_id", "left").withColumn(
        count_column, zero_if_null(count_column)
    )


def increment_usage_counters(
    discounts: DataFrame, usage_df: DataFrame, code_column: str
) -> DataFrame:
    """Return the codes referenced in `usage_df`, with `usagecount` incremented once per referencing row."""
    used_codes = with_usage_count(discounts, usage_df, code_column, "_uses").where(
        col("_uses") > 0
    )
    return used_codes.withColumn("usagecount", col("usagecount") + col("_uses")).drop(
        "_uses"
    )


def compute_usage_counters(
    discounts: DataFrame, orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each code's order uses, delivery uses and updated counter. Uses on order lines are never counted."""
    usage_counts = with_usage_count(
        discounts, orders, "discount_order_id", "order_uses"
    )
    usage_counts = with_usage_count(
        usage_counts, deliveries, "delivery_discount", "delivery_uses"
    )
    total_uses = col("usagecount") + col("order_uses") + col("delivery_uses")
    return usage_counts.select(
        "discount_id",
        "order_uses",
        "delivery_uses",
        total_uses.alias("new_usagecount"),
        (total_uses >= col("usagelimit")).alias("exhausted"),
    )


def with_use_numbers(
    df: DataFrame, code_column: str, order_by: tuple[str, ...]
) -> DataFrame:
    """Add `use_no`, a 1-based row number per discount code. It is null for rows without a code."""
    timeline = Timeline.of(
        df.where(col(code_column).isNotNull()), [code_column], order_by
    )
    no_code_df = df.where(col(code_column).isNull())
    return (
        timeline.running(use_no=running_count())
        .rows()
        .unionByName(no_code_df, allowMissingColumns=True)
    )


def get_redemptions(
    discounts: DataFrame, orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return every use of a known code, numbered chronologically and flagged if it is within the usage limit.

    The counter is incremented before the limit is checked, so an unused code with a limit of 100 allows 99 uses.
    """

    def select_uses(
        df: DataFrame, use_kind: str, id_column: str, code_column: str
    ) -> DataFrame:
        return df.where(col(code_column).isNotNull()).select(
            lit(use_kind).alias("use_kind"),
            col(id_column).alias("use_id"),
            col(code_column).alias("discount_id"),
            col("order_date").alias("used_at"),
        )

    order_uses = select_uses(orders, "order", "order_id", "discount_order_id")
    delivery_uses = select_uses(
        deliveries.join(orders, "order_id"),
        "delivery",
        "delivery_id",
        "delivery_discount",
    )
    timeline = Timeline.of(
        order_uses.unionByName(delivery_uses),
        ["discount_id"],
        ["used_at", "use_kind", "use_id"],
    )
    within_limit = col("usagecount") < col("usagelimit") - col("use_no")
    numbered_uses = (
        timeline.running(use_no=running_count()).rows().join(discounts, "discount_id")
    )
    return numbered_uses.select(
        *order_uses.columns, "use_no", within_limit.alias("within_limit")
    )
