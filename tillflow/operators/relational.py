"""Common relational operators, designed to avoid single-task bottlenecks on skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    stack,
    struct,
)

from tillflow.functions.checks import holds
from tillflow.operators.sizing import shuffle_partitions
from tillflow.sources.scratch import materialize

# Log entries are applied in this order. Timestamps can tie, and IDs are not necessarily chronological.
CALL_ORDER = ("ts", "call_id")
REQUEST_ORDER = ("ts", "request_id")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame to an aggregate that has one row per join key.

    Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. An aggregate on
    the join key is already partitioned by it, which would disable that optimisation. Passing the key through a one-row
    `stack` makes Spark treat it as a new column, at no cost when the aggregate is small enough to broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    value_cols = [name for name in agg_df.columns if name not in join_keys]
    return df.join(
        agg_df.select(stack(lit(1), *join_keys).alias(*join_keys), *value_cols),
        join_keys,
        how,
    )


def join_on_nullable_key(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Left-join on a nullable foreign key. Rows with a null key bypass the join and its shuffle.

    `df` is read twice, so it should come directly from a scan.
    """
    return union_all(
        [
            df.where(col(on).isNotNull()).join(lookup_df, on, "left"),
            df.where(col(on).isNull()),
        ]
    )


def repartition_for_fan_out(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by their input, so a small input with a large output would otherwise run in very few tasks.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *partition_cols)


def with_exists_flag(
    df: DataFrame, key_col: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`: whether `key_col` is in the first column of `ids`, which must be unique. Nulls never match."""
    known_ids = ids.select(
        col(ids.columns[0]).alias(key_col), lit(True).alias(flag_col)
    )
    return df.join(known_ids, key_col, "left").select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def with_claimed_flag(
    calls: DataFrame,
    key_cols: Sequence[str],
    claim_condition: Column,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Add `claimed`: whether the call's key is in `existing` or taken by an earlier call meeting `claim_condition`."""
    sort_key = struct(*CALL_ORDER)
    claims = calls.where(claim_condition).select(*key_cols, *CALL_ORDER)
    if existing is not None:
        # Existing rows have a null timestamp, and nulls sort first, so they precede every call.
        call_keys = calls.select(*key_cols).distinct()
        claims = union_all(
            [
                claims,
                join_aggregate(
                    existing.select(*key_cols), call_keys, key_cols, "left_semi"
                ),
            ]
        )
    first_claims = (
        claims.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.min(sort_key).alias("_first"))
    )
    return join_aggregate(calls, first_claims, key_cols).select(
        *calls.columns, holds(col("_first") < sort_key).alias("claimed")
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark applies a small limit within each task before the shuffle, so a large group is never shuffled in full.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: Column | int = 0
) -> DataFrame:
    """Materialize the rows and number them consecutively from `after` + 1. `order_by` must have no ties.

    Rows are sorted globally and numbered within each partition. Only the per-partition row counts are collected, to
    compute each partition's offset.
    """
    # The low 33 bits of this ID are the row index within the partition.
    local_row_number = monotonically_increasing_id() % 2**33 + 1 + after
    ranked = materialize(
        df.orderBy(*order_by).withColumns(
            {output_col: local_row_number, "_part": spark_partition_id()}
        )
    )
    partition_sizes = dict(ranked.groupBy("_part").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = get(lit(list(offsets)).cast("array<bigint>"), "_part")
    return ranked.withColumn(output_col, col(output_col) + offset).drop("_part")
