"""The catalogue as a Type 2 slowly changing dimension (SCD): every product version with its validity period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from tillflow.functions.checks import is_not_true
from tillflow.operators.catalogue import RECORD_FIELDS, parse_changes
from tillflow.operators.relational import CALL_ORDER, union_all
from tillflow.operators.timeline import Timeline, latest, previous_non_null, running_sum
from tillflow.sources.scratch import materialize

CHANGE_OPS = ("put_product", "set_price", "delete_product")

TRACKED_COLUMNS = ("product_name", "description", "price", "category_id")


def build_version_history(products: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per version, numbered from 1 per product and valid over [`valid_from`, `valid_to`).

    `valid_from` is null for a stored product's first version, and `valid_to` is null for a current version. A new
    version starts only when the calls at a timestamp produce a net change in the product's state.
    """
    state = col("state")
    previous_state = col("before.state")
    # Wrap the state in a struct so that null, which marks a deleted product, is forward-filled like any other value.
    transitions = materialize(
        Timeline.of(_compute_product_states(products, calls), ["product_id"], ["ts"])
        .running(before=previous_non_null(struct(state)))
        .transform(lambda df: df.where(~state.eqNullSafe(previous_state)))
        .running(version_no=running_sum(state.isNotNull().cast("bigint")))
        .rows()
        .select(
            "product_id",
            "version_no",
            "ts",
            "state",
            previous_state.isNotNull().alias("ends_one"),
        )
    )
    expired_version_no = (col("version_no") - state.isNotNull().cast("bigint")).alias(
        "version_no"
    )
    end_times = transitions.where("ends_one").select(
        "product_id", expired_version_no, col("ts").alias("valid_to")
    )
    versions = transitions.where(state.isNotNull()).join(
        end_times, ["product_id", "version_no"], "left"
    )
    validity_columns = [col("ts").alias("valid_from"), "valid_to"]
    return versions.select(
        "product_id",
        "version_no",
        *validity_columns,
        *(f"state.{name}" for name in TRACKED_COLUMNS),
    )


def in_force(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the versions valid at `as_of`, at most one per product."""
    return history.where(
        is_not_true(as_of < col("valid_from")) & is_not_true(col("valid_to") <= as_of)
    )


def _compute_product_states(products: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each product's stored `state` (with a null `ts`) and its state after every timestamp with a valid call."""
    is_delete = col("op") == "delete_product"
    changes = parse_changes(calls).where(
        col("flaw").isNull() | (is_delete & col("product_id").isNotNull())
    )
    initial_events = products.withColumn("op", lit("put_product"))
    events = union_all([initial_events, changes]).select(
        "product_id", *CALL_ORDER, "op", *TRACKED_COLUMNS
    )

    # A price set on a deleted product is harmless because the next put overwrites it.
    record = when(
        col("op") != "set_price",
        struct(when(~is_delete, struct(*RECORD_FIELDS)).alias("fields")),
    )
    timeline = Timeline.of(events, ["product_id"], CALL_ORDER)
    filled_df = timeline.running(
        record=latest(record), last_price=latest(col("price"))
    ).rows()
    state = max_by(
        col("record.fields").withField("price", col("last_price")), struct("call_id")
    )
    return materialize(filled_df.groupBy("product_id", "ts").agg(state.alias("state")))
