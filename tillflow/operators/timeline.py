"""Per-key running aggregates that stay parallel under data skew.

A window partitioned by key sends all rows of a key to one task. A `Timeline` first counts rows to detect hot keys.
Non-skewed keys use a regular window. Hot keys are range-partitioned into consecutive blocks; each block computes its
own window and merges in a one-row summary of the preceding blocks. Both paths give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillflow.functions.amounts import zero_if_null
from tillflow.operators.sizing import get_min_block_rows, shuffle_partitions
from tillflow.sources.scratch import materialize

# Keep blocks well below the average shuffle partition size so that they distribute evenly.
BLOCKS_PER_PARTITION = 3

# Cap the block size to fit in one task's memory, even with few shuffle partitions.
MAX_BLOCK_ROWS = 2_000_000

# Rows are first counted by hash bucket. Use enough buckets that one without a hot key rarely exceeds the block size.
BUCKETS_PER_BLOCK = 4

BLOCK_COLUMN = "_block"

# Monotonically increasing within each key, but not consecutive.
POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over the rows of a key: either a sum or the last non-null value."""

    value: Column
    is_sum: bool
    includes_row: bool = True

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the aggregate at each row of an ordered window."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if self.includes_row else -1
        )
        return (
            F.sum(self.value) if self.is_sum else last(self.value, ignorenulls=True)
        ).over(frame)

    def of_block(self) -> Column:
        """Return one block's partial aggregate, to be carried forward to later blocks."""
        return (
            F.sum(self.value)
            if self.is_sum
            else max_by(self.value, when(self.value.isNotNull(), position()))
        )

    def continued(self, prefix_value: Column, local_value: Column) -> Column:
        """Merge the aggregate of all preceding blocks with the running value in the current block."""
        return (
            zero_if_null(prefix_value) + local_value
            if self.is_sum
            else coalesce(local_value, prefix_value)
        )


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return RunningAggregate(zero_if_null(value), is_sum=True)


def running_count() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return running_sum(lit(1))


def latest(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(value, is_sum=False)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, is_sum=False, includes_row=False)


def position() -> Column:
    """Return a timeline row's position within its key. Later rows have higher positions."""
    return col(POSITION_COLUMN)


@dataclass(frozen=True)
class HotKeyBlocks:
    """Hot-key rows, each tagged with its block ID in `BLOCK_COLUMN`."""

    rows: DataFrame
    count: int
    is_stored: bool = False

    def stored(self) -> DataFrame:
        """Return the rows, materializing them if needed so that they are cheap to reuse."""
        return self.rows if self.is_stored else materialize(self.rows)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition to one block per task. Hash partitioning would put several blocks in the same partition."""
        return df.repartitionById(self.count, BLOCK_COLUMN)

    def holding(self, df: DataFrame) -> HotKeyBlocks:
        """Wrap transformed rows in a new instance with the same block count."""
        return HotKeyBlocks(df, self.count)


@dataclass(frozen=True)
class Timeline:
    """Rows in a fixed order per key. `whole` holds the non-skewed keys and `split` holds the hot-key blocks."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    split: HotKeyBlocks | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Timeline:
        """Partition rows by `key_cols` and sort them ascending by `order_cols`, which must have no ties.

        Hot-key detection runs one or two small jobs, so materialize `df` first if it is expensive to compute.
        """
        key_cols = tuple(key_cols)
        order_cols = tuple(order_cols)
        key_hash = xxhash64(*key_cols)
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*key_cols).orderBy(*order_cols))
            .cast("bigint")
        )
        hot_hashes, n_blocks = _plan_blocks(df, key_hash)
        if not hot_hashes:
            return cls(key_cols, order_cols, df.withColumn(POSITION_COLUMN, row_number))

        is_hot = key_hash.isin(hot_hashes)
        # Range boundaries come from sampling, so materialize the blocks before anything depends on them.
        blocks = materialize(
            df.where(is_hot)
            .repartitionByRange(n_blocks, *key_cols, *order_cols)
            .sortWithinPartitions(*key_cols, *order_cols)
            .withColumns(
                {
                    BLOCK_COLUMN: spark_partition_id(),
                    POSITION_COLUMN: monotonically_increasing_id() + 1,
                }
            )
        )
        non_skewed = df.where(~is_hot).withColumn(POSITION_COLUMN, row_number)
        return cls(
            key_cols,
            order_cols,
            non_skewed,
            HotKeyBlocks(blocks, n_blocks, is_stored=True),
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        df = (
            self.whole.unionByName(self.split.rows.drop(BLOCK_COLUMN))
            if self.split
            else self.whole
        )
        return df.drop(POSITION_COLUMN)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a row-wise transformation, such as a filter."""
        return replace(
            self,
            whole=func(self.whole),
            split=self.split and self.split.holding(func(self.split.rows)),
        )

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns that depend only on the current row."""
        return self.transform(lambda df: df.withColumns(columns))

    def running(
        self, within: Sequence[str] = (), **aggregates: RunningAggregate
    ) -> Timeline:
        """Add running aggregates, partitioned by the key and any `within` columns."""
        group_cols = [*self.key, *within]
        window = Window.partitionBy(*group_cols).orderBy(*self.order)
        non_skewed = self.whole.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        return replace(
            self,
            whole=non_skewed,
            split=self.split
            and _compute_running_in_blocks(self.split, self.key, within, aggregates),
        )


def _plan_blocks(df: DataFrame, key_hash: Column) -> tuple[list[int], int]:
    """Return the hashes of the keys that exceed the block size, and the number of blocks they need.

    There are at most a few such keys per shuffle partition, regardless of data size. Per-key counts are only computed
    for hash buckets that exceed the block size.
    """
    target_blocks = BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucket = pmod(key_hash, lit(BUCKETS_PER_BLOCK * target_blocks))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    block_rows = max(
        get_min_block_rows(df.sparkSession), sum(bucket_sizes.values()) / target_blocks
    )
    oversized_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > block_rows
    ]
    if not oversized_buckets:
        return [], 0
    hot_key_counts = dict(
        df.where(bucket.isin(oversized_buckets))
        .groupBy(key_hash)
        .count()
        .where(col("count") > block_rows)
        .collect()
    )
    return list(hot_key_counts), math.ceil(
        sum(hot_key_counts.values()) / min(block_rows, MAX_BLOCK_ROWS)
    )


def _compute_running_in_blocks(
    blocks: HotKeyBlocks,
    key_cols: Sequence[str],
    within: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> HotKeyBlocks:
    df = blocks.stored()
    group_cols = [*key_cols, *within]
    partial_aggs = df.groupBy(*group_cols, BLOCK_COLUMN).agg(
        *(agg.of_block().alias(name) for name, agg in aggregates.items())
    )
    cross_block_window = Window.partitionBy(*group_cols).orderBy(BLOCK_COLUMN)
    prefix_exprs = [
        replace(agg, value=col(name), includes_row=False)
        .over(cross_block_window)
        .alias(name)
        for name, agg in aggregates.items()
    ]
    # Null struct fields compare equal, so wrapping the join key in a struct makes the join null-safe.
    group_key = struct(*group_cols).alias("_group")
    prefix_aggs = partial_aggs.select(
        BLOCK_COLUMN, group_key, struct(*prefix_exprs).alias("_carried")
    )
    if not within:
        # Small enough to broadcast: there is only one row per (block, hot key) pair.
        prefix_aggs = broadcast(prefix_aggs)

    block_window = Window.partitionBy(BLOCK_COLUMN, *group_cols).orderBy(
        POSITION_COLUMN
    )
    columns = {
        name: agg.continued(col("_carried")[name], agg.over(block_window))
        for name, agg in aggregates.items()
    }
    joined = (
        df.select("*", group_key)
        .join(prefix_aggs, [BLOCK_COLUMN, "_group"])
        .drop("_group")
    )
    return blocks.holding(blocks.spread(joined).withColumns(columns).drop("_carried"))
