"""Bloom filtering of a large table by a smaller key set, so that only candidate matches are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    lit,
    shiftright,
    xxhash64,
)

from tillflow.functions.checks import holds
from tillflow.operators.relational import join_aggregate
from tillflow.sources.scratch import materialize

# A broadcast table of this many 64-bit words takes a few tens of megabytes.
BROADCAST_WORDS = 2**20


def get_bit_mask(place: Column) -> Column:
    """Return a 64-bit mask with a single bit set, at the index given by the low six bits of `place`."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), place.bitwiseAND(63).cast("int")
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a table that is small enough to broadcast regardless of the number of keys.

    There are no false negatives. The false positive rate rises as the filter fills up.
    """

    words: DataFrame
    key_types: dict[str, str]

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a Bloom filter from the rows of `keys`. As in a join, a key with a null column never matches."""
        word_index, mask = _hash_to_word_and_mask(keys.columns)
        words = (
            keys.dropna()
            .groupBy(word_index.alias("_word"))
            .agg(bit_or(mask).alias("_bits"))
        )
        return cls(broadcast(materialize(words)), dict(keys.dtypes))

    def sift(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, matching key columns by name."""
        return rows.join(
            self.words,
            self._passes([F.col(name) for name in self.key_types]),
            "left_semi",
        )

    def residue(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `sift` filters out."""
        return rows.join(
            self.words,
            self._passes([F.col(name) for name in self.key_types]),
            "left_anti",
        )

    def split(
        self, rows: DataFrame, *keys: Sequence[Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those that pass the filter on at least one of the given keys, and the rest.

        Prefer `sift` before a semi or anti join, which Spark would push down below this split.
        """
        is_candidate = F.col("_passes")
        flagged = rows.withColumn("_passes", lit(False))
        for key in keys:
            joined = flagged.join(self.words, self._passes(key), "left")
            flagged = joined.withColumn(
                "_passes", is_candidate | holds(F.col("_bits") != 0)
            ).drop("_word", "_bits")
        return flagged.where(is_candidate).drop("_passes"), flagged.where(
            ~is_candidate
        ).drop("_passes")

    def _passes(self, key: Sequence[Column]) -> Column:
        word_index, mask = _hash_to_word_and_mask(
            [
                col.try_cast(dtype)
                for col, dtype in zip(key, self.key_types.values(), strict=True)
            ]
        )
        return (word_index == F.col("_word")) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )


def _hash_to_word_and_mask(key: Sequence[Column | str]) -> tuple[Column, Column]:
    """Hash a key to a word index and a mask of its two bits within that word."""
    key_hash = xxhash64(*key)
    word_index = shiftright(key_hash, 12).bitwiseAND(BROADCAST_WORDS - 1)
    return word_index, get_bit_mask(key_hash).bitwiseOR(
        get_bit_mask(shiftright(key_hash, 6))
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of the keys, with no false positives."""
    return join_aggregate(
        BloomFilter.of(keys).sift(rows), keys.distinct(), keys.columns, "left_semi"
    )


def transform_matching_rows(
    rows: DataFrame, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the rows that may match `keys`, passing the rest through unchanged.

    `transform` must only affect rows with a matching key, since it may also receive false positives.
    """
    bloom_filter = BloomFilter.of(keys)
    return bloom_filter.residue(rows).unionByName(
        transform(bloom_filter.sift(rows)).select(rows.columns)
    )
