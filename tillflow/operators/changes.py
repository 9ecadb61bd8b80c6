"""Inserts and keyed updates on immutable tables, returning either the new rows or the updated table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillflow.functions.amounts import zero_if_null
from tillflow.model import rules
from tillflow.operators.relational import CALL_ORDER, with_global_row_number, union_all
from tillflow.sources.scratch import materialize


def assign_ids(
    rows: DataFrame, target: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign sequential ids sorted by `order_by`, starting after the maximum id in the first column of `target`."""
    id_column = target.columns[0]
    return with_global_row_number(
        rows,
        order_by,
        id_column,
        after=target.agg(zero_if_null(F.max(id_column))).scalar(),
    )


def with_new_ids(
    calls: DataFrame, success_outcome: str, target: DataFrame
) -> DataFrame:
    """Assign the next ids of `target` to validated calls with `success_outcome`. Other calls get a null id."""
    calls = materialize(calls)
    return union_all(
        [
            assign_ids(accepted(calls, success_outcome), target, CALL_ORDER),
            refused(calls, success_outcome),
        ]
    )


def accepted(calls: DataFrame, *success_outcomes: str) -> DataFrame:
    """Return the validated calls whose outcome is in `success_outcomes`."""
    return calls.where(col("outcome").isin(*success_outcomes))


def refused(calls: DataFrame, *success_outcomes: str) -> DataFrame:
    """Return the validated calls whose outcome is not in `success_outcomes`."""
    return calls.where(~col("outcome").isin(*success_outcomes))


def null_unless_accepted(success_outcome: str, *columns: str) -> list[Column]:
    """Return the given columns, set to null where the call's outcome is not `success_outcome`."""
    return [
        when(col("outcome") == success_outcome, col(name)).alias(name)
        for name in columns
    ]


def get_rejected_calls(
    calls: DataFrame, *success_outcomes: str, id_column: str = "call_id"
) -> DataFrame:
    """Return each rejected call's id, timestamp and reason. Arguments are omitted as they may contain credentials."""
    return refused(calls, *success_outcomes).select(
        id_column, "ts", col("outcome").alias("reason")
    )


def with_defaults(table: str, rows: DataFrame, insert_ts: Column) -> DataFrame:
    """Add the declared defaults for columns missing from the new rows. Explicit nulls are preserved."""
    defaults = {
        name: lit(value) for name, value in rules.DEFAULTS.get(table, {}).items()
    }
    defaults |= dict.fromkeys(rules.INSERT_TIMESTAMP_COLUMNS.get(table, ()), insert_ts)
    if table == "customer_products":
        defaults["quantity"] = when(col("kind") == "cart", rules.DEFAULT_CART_QUANTITY)
        defaults["entry_date"] = when(col("kind") != "wish", insert_ts)
    return rows.withColumns(
        {name: value for name, value in defaults.items() if name not in rows.columns}
    )


def align_to_schema(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Align the rows to the schema of `target`, filling missing columns with null and widening types as needed."""
    common_columns = [name for name in target.columns if name in rows.columns]
    return union_all([target.limit(0), rows.select(common_columns)])


def _join_and_overwrite(
    target: DataFrame, updates: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    join_keys = list(join_keys) or target.columns[:1]
    update_columns = [name for name in updates.columns if name not in join_keys]
    new_values = col("_new")
    values = {
        name: when(new_values.isNotNull(), new_values[name]).otherwise(col(name))
        for name in update_columns
    }
    joined = target.join(
        updates.select(*join_keys, struct(*update_columns).alias("_new")),
        join_keys,
        how,
    )
    return joined.withColumns(values).select(target.columns)


def update_rows(
    target: DataFrame, updates: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Update matching rows of `target` with the column values in `updates`, including nulls.

    `updates` must have at most one row per key. `join_keys` defaults to the first column of `target`.
    """
    return _join_and_overwrite(target, updates, join_keys, "left")


def get_updated_rows(
    target: DataFrame, updates: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Apply updates like `update_rows`, but return only the matched rows."""
    return _join_and_overwrite(target, updates, join_keys, "inner")
