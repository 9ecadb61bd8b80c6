"""Sample sources to target weights and partition the resulting mix into shuffled shards.

Each source is put in a seeded random order, repeated until it reaches its target, and split into blocks with equal word
counts. This gives each source an exact block quota. A binary tree over the shards splits these quotas: each node samples
its left child's share from a multivariate hypergeometric distribution, as a global shuffle of the blocks would. Each
shard then takes a disjoint range of a permutation of every source's blocks, so no block is sampled twice, and is
shuffled independently.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillflow.llm.ragged import RaggedArray
from tillflow.llm.tables import broadcast_if_small
from tillflow.llm.words import WORD_PATTERN
from tillflow.operators.sizing import shuffle_partitions
from tillflow.sources.scratch import materialize

# Limit the number of sources in a mix, because one row per source is collected to the driver and broadcast.
MAX_SOURCES = 200_000

BLOCKS_PER_SHARD = 256

# NumPy's hypergeometric sampler requires fewer than a billion items.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling and shard assignment plan for a mix.

    `documents` has one row per source and id: `doc_id`, `source`, `size`, `source_size`, `target` and `key`. `draws`
    has one row per sampled copy: the document's `key`, the copy's `epoch`, its `shard` and its `turn` (the sort key
    within the shard).
    """

    documents: DataFrame
    draws: DataFrame
    n_shards: int

    def report(self) -> DataFrame:
        """Return each document with its number of sampled `copies` and their total word count, `taken`."""
        copy_counts = self.draws.groupBy("key").agg(count("*").alias("copies"))
        docs_with_counts = self.documents.join(copy_counts, "key", "left").fillna(
            0, ["copies"]
        )
        return docs_with_counts.withColumn("taken", col("size") * col("copies")).drop(
            "key"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs`, once per sampled copy, with one shuffled shard per partition."""
        sampled_rows = docs.select(_key(), struct("*").alias("row")).join(
            broadcast_if_small(self.draws), "key"
        )
        return (
            sampled_rows.repartitionById(self.n_shards, "shard")
            .sortWithinPartitions("turn")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    scale_factor: float = 1.0,
    max_epochs: float = 3,
    shard_words: int = 4_000_000,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `(doc_id, source, text)` with `scale_factor` times the total word count of the input.

    The word budget is allocated to sources by weight. Null is a valid source, and sources without a weight are
    excluded. Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    Texts are never truncated, so a source can miss its target by up to half a document. Copy counts within a source
    differ by at most one. The result depends on the rows and the seed, but not on row order or partitioning.

    A null or blank text has size 0 and is never sampled. Rows with the same source and id, including nulls, count as
    one document of their combined size and are sampled together. An empty table produces an empty mix. Other columns
    are ignored.
    """
    if len(weights) > MAX_SOURCES or min(weights.values(), default=0) < 0:
        raise ValueError(
            f"a mix takes at most {MAX_SOURCES} weights, none of them negative"
        )
    spark = docs.sparkSession
    n_words = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    doc_sizes = docs.select(
        _key(), "doc_id", col("source").cast("string"), n_words.alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.groupBy("key", "doc_id", "source").agg(F.sum("size").alias("size"))
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )

    source_sizes = _collect_source_sizes(sources, list(weights))
    word_budget = scale_factor * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = allocate_capped_shares(
        word_budget, np.array(list(weights.values()), float), max_epochs * source_sizes
    )
    target_lookup = _broadcast_source_lookup(
        spark, list(weights), number=np.arange(len(weights)), target=targets
    )
    documents = _join_on_source(
        _join_on_source(doc_sizes, sources), target_lookup
    ).fillna(0.0, ["target"])

    n_shards = max(1, math.ceil(targets.sum() / shard_words))
    block_words = max(
        1, math.ceil(targets.sum() / min(n_shards * BLOCKS_PER_SHARD, _MAX_BLOCKS))
    )
    blocks = _assign_blocks_to_shards(
        spark, np.ceil(targets / block_words).astype(np.int64), n_shards, seed
    )
    sampled_copies = _explode_copies(
        _assign_shuffled_offsets(documents, seed), block_words
    ).join(blocks, ["number", "block"])
    draws = materialize(
        sampled_copies.select(
            "key", "epoch", "shard", xxhash64(lit(seed), "key", "epoch").alias("turn")
        )
    )
    return MixPlan(documents.drop("number"), draws, n_shards)


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> dict[str | None, float]:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with null last."""
    sources = (
        docs.select(col("source").cast("string"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
    )
    return {
        row.source: cycle[index % len(cycle)]
        for index, row in enumerate(sources.take(MAX_SOURCES + 1))
    }


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess until no share exceeds its cap or all are capped."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return shares


def split_quotas(
    quotas: np.ndarray, n_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, RaggedArray]]:
    """Yield each shard in `shard_range` with its assigned slots in `[0, quota)` for every source.

    Shard sizes differ by at most one slot. Each tree node seeds its own random generator, so any task can traverse to
    its shards independently and stay consistent with all other tasks.
    """
    n_blocks = int(quotas.sum())

    def split_node(
        low: int, high: int, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, RaggedArray]]:
        if high <= shard_range.start or shard_range.stop <= low:
            return
        if high - low == 1:
            yield low, RaggedArray.ranges(starts, counts)
            return
        mid = (low + high) // 2
        left_capacity = n_blocks * mid // n_shards - n_blocks * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        yield from split_node(low, mid, starts, left_counts)
        yield from split_node(mid, high, starts + left_counts, counts - left_counts)

    return split_node(0, n_shards, np.zeros_like(quotas), quotas)


def _key() -> Column:
    """Build a fixed-width document join key. Struct equality is null-safe for its fields."""
    source_hash = xxhash64(col("source").cast("string"))
    return struct(
        source_hash.alias("source"), col("doc_id").cast("bigint").alias("id")
    ).alias("key")


def _broadcast_source_lookup(
    spark: SparkSession, names: list[str | None], **columns: np.ndarray
) -> DataFrame:
    return broadcast(
        spark.createDataFrame(
            pa.table({"source": pa.array(names, pa.string()), **columns})
        )
    )


def _join_on_source(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    renamed_lookup = lookup.withColumnRenamed("source", "name")
    return rows.join(
        renamed_lookup, col("source").eqNullSafe(col("name")), "left"
    ).drop("name")


def _collect_source_sizes(sources: DataFrame, names: list[str | None]) -> np.ndarray:
    indexed_sources = _join_on_source(
        sources,
        _broadcast_source_lookup(
            sources.sparkSession, names, number=np.arange(len(names))
        ),
    )
    sizes = dict(indexed_sources.select("number", "source_size").dropna().collect())
    return np.array([sizes.get(index, 0) for index in range(len(names))], float)


def _assign_shuffled_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Return documents eligible for sampling with `end`, the cumulative word count per source in shuffled order.

    Documents are ordered by a seeded hash. Hash ranges split each source into evenly sized buckets (`stratum`), so that
    no single task has to process an entire source.
    """
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), "key"), 11)
    bucket = floor(sort_hash / 2**53 * shuffle_partitions(documents.sparkSession))
    bucketed_docs = documents.where(
        (col("size") > 0) & (col("target") > 0)
    ).withColumns({"lot": sort_hash, "stratum": bucket})
    bucket_sizes = bucketed_docs.groupBy("number", "stratum").agg(
        F.sum("size").alias("words")
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("number").orderBy("stratum")
    ) - col("words")
    end_in_bucket = F.sum("size").over(
        Window.partitionBy("number", "stratum").orderBy("lot", "key")
    )
    docs_with_offsets = bucketed_docs.join(
        bucket_sizes.withColumn("before", bucket_offset), ["number", "stratum"]
    )
    return docs_with_offsets.withColumn("end", col("before") + end_in_bucket)


def _explode_copies(docs_with_offsets: DataFrame, block_words: int) -> DataFrame:
    """Return one row per copy whose midpoint offset is below the target, with the `block` containing that midpoint."""
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")) - 1)
    midpoint = col("epoch") * col("source_size") + col("end") - col("size") / 2
    return (
        docs_with_offsets.withColumn("epoch", explode(epochs))
        .where(midpoint < col("target"))
        .select("key", "epoch", "number", floor(midpoint / block_words).alias("block"))
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to every `block` of every source `number`."""
    # A stride coprime with the quota visits every block exactly once.
    rng = np.random.default_rng(seed)
    shifts, strides = rng.integers(np.maximum(quotas, 1), size=(2, len(quotas)))
    while (not_coprime := np.gcd(strides, np.maximum(quotas, 1)) != 1).any():
        strides += not_coprime

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_shard = batch["id"][0].as_py()
            for shard, slots in split_quotas(
                quotas, n_shards, range(first_shard, first_shard + len(batch)), seed
            ):
                source_ids = slots.row_numbers()
                block_ids = (
                    slots.values * strides[source_ids] + shifts[source_ids]
                ) % quotas[source_ids]
                yield pa.record_batch(
                    {
                        "number": source_ids,
                        "block": block_ids,
                        "shard": np.full(len(block_ids), shard, np.int32),
                    }
                )

    shards = spark.range(
        0, n_shards, numPartitions=min(n_shards, spark.sparkContext.defaultParallelism)
    )
    return shards.mapInArrow(assign_blocks, "number bigint, block bigint, shard int")
