"""Word shingle sets for documents, with a prefix filter that cheaply rules out most sets as near-duplicates.

If two sets share `o` shingles, their first `e` shared shingles in hash order are among the first `size - o + e` of
each set. A set can therefore be pruned if too few of its leading shingles occur in any other set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, least

from tillflow.llm.ragged import RaggedArray, run_starts, runs
from tillflow.llm.tasks import slice_batches, text_slices
from tillflow.llm.words import ngram_hashes, split_words
from tillflow.operators.sizing import shuffle_partitions

# A set's probes are its prefix, extended by a margin of the set size divided by this value.
PROBE_MARGIN_DIVISOR = 8

PROBES_PER_BUCKET = 2**20

_MULTIPLE_OWNERS = 0


def shingle_sets(texts: pa.Array, ngram_size: int) -> RaggedArray:
    """Return each text's sorted, distinct 64-bit shingle hashes. Fewer than `ngram_size` words form one shingle."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    utf8 = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, utf8), np.uint64, len(utf8))
    hashes, is_shingle = ngram_hashes(
        words.holding(word_hashes[words.values]), ngram_size
    )
    is_first = np.zeros(len(hashes), bool)
    is_first[words.offsets[:-1][words.lengths() > 0]] = True
    is_shingle |= is_first

    shingles = words.holding(hashes.view(np.int64)).where(is_shingle)
    for row in shingles:
        row.sort()
    return shingles.where(run_starts(shingles.values) | is_first[is_shingle])


def _compute_digests(sets: RaggedArray) -> np.ndarray:
    """Compute a 128-bit digest of each set, split into two int64 halves."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )


def summarize_sets(texts_df: DataFrame, ngram_size: int) -> DataFrame:
    """Map each `(doc_id, text)` row to its shingle set's `size` and digest halves, `set_key` and `set_check`."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], ngram_size)
            columns = [batch["doc_id"], sets.lengths(), *_compute_digests(sets)]
            yield pa.record_batch(columns, ["doc_id", "size", "set_key", "set_check"])

    return texts_df.mapInArrow(
        summarize_batches,
        "doc_id bigint, size bigint, set_key bigint, set_check bigint",
    )


def materialize_shingle_sets(texts_df: DataFrame, ngram_size: int) -> DataFrame:
    """Map each `(doc_id, text)` row to its `set_key` and full `shingles` array."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], ngram_size)
            columns = [batch["doc_id"], _compute_digests(sets)[0], sets.to_lists()]
            yield pa.record_batch(columns, ["doc_id", "set_key", "shingles"])

    return texts_df.mapInArrow(
        shingle_batches, "doc_id bigint, set_key bigint, shingles array<bigint>"
    )


def count_matched_probes(
    texts_df: DataFrame, ngram_size: int, threshold_pct: int, n_shingles: int
) -> DataFrame:
    """Return `n_matched` per `set_key`: an upper bound on its probes shared with other sets. Omit unmatched sets.

    `n_shingles` is the total across all sets. Each probe is shuffled as its bucket plus 32 hash bits. Collisions only
    cause false positives, so no similar pair is missed. Probes are deduplicated within each batch, so common passages
    cause no skew. Matches found within a batch are sent in the same shuffle, distributed evenly across the buckets.
    """
    n_buckets = max(
        shuffle_partitions(texts_df.sparkSession),
        _probe_count(n_shingles, threshold_pct) // PROBES_PER_BUCKET,
    )

    def bucket_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe_chunks = [
                _select_probes(batch["text"][chunk], ngram_size, threshold_pct)
                for chunk in text_slices(batch["text"])
            ]
            hashes, owners = map(np.concatenate, zip(*probe_chunks, strict=True))
            slots = hashes % (n_buckets << 32)
            by_slot, is_shared = _group_by_slot(slots, hashes ^ owners)
            local_matches = owners[by_slot.values[by_slot.spread(is_shared)]]

            distinct_indices = by_slot.values[by_slot.offsets[:-1]]
            slots = slots[distinct_indices]
            owners = np.where(is_shared, _MULTIPLE_OWNERS, owners[distinct_indices])
            buckets = runs(slots.astype(np.int32), run_starts(slots >> 32))
            yield pa.record_batch(
                {
                    "bucket": slots[buckets.offsets[:-1]] >> 32,
                    "slots": buckets.to_bytes(),
                    "owners": buckets.holding(owners).to_bytes(),
                    "matched": RaggedArray(
                        local_matches,
                        np.linspace(
                            0, len(local_matches), len(buckets) + 1, dtype=np.int64
                        ),
                    ).to_bytes(),
                }
            )

    def match_probes(bucket: pa.Table) -> pa.Table:
        slots, owners, local_matches = (
            RaggedArray.of_bytes(bucket[name].combine_chunks(), dtype).values
            for name, dtype in (
                ("slots", np.int32),
                ("owners", np.int64),
                ("matched", np.int64),
            )
        )
        by_slot, is_shared = _group_by_slot(slots, owners)
        bucket_matches = owners[by_slot.values[by_slot.spread(is_shared)]]
        return pa.table(
            {
                "set_key": np.concatenate(
                    [local_matches, bucket_matches[bucket_matches != _MULTIPLE_OWNERS]]
                )
            }
        )

    probes_df = texts_df.select("text").mapInArrow(
        bucket_probes, "bucket bigint, slots binary, owners binary, matched binary"
    )
    matches_df = probes_df.groupBy("bucket").applyInArrow(
        match_probes, "set_key bigint"
    )
    return matches_df.groupBy("set_key").agg(count("*").alias("n_matched"))


def filter_candidate_sets(
    sets_df: DataFrame, matched: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep `(set_key, size, ...)` rows with enough matched probes for the smallest set that could be similar."""
    min_size = ceil(col("size") * threshold_pct / 100)
    min_matches = least(
        ceil(min_size * threshold_pct / 100), ceil(min_size / PROBE_MARGIN_DIVISOR)
    )
    return (
        sets_df.join(matched, "set_key")
        .where(col("n_matched") >= min_matches)
        .select(*sets_df.columns)
    )


def _probe_count(size: int | np.ndarray, threshold_pct: int) -> int | np.ndarray:
    min_overlap = -(-size * threshold_pct // 100)
    return (
        size - min_overlap + np.minimum(min_overlap, -(-size // PROBE_MARGIN_DIVISOR))
    )


def _select_probes(
    texts: pa.Array, ngram_size: int, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    sets = shingle_sets(texts, ngram_size)
    probe_indices = RaggedArray.ranges(
        sets.offsets[:-1], _probe_count(sets.lengths(), threshold_pct)
    )
    return sets.values[probe_indices.values], probe_indices.spread(
        _compute_digests(sets)[0]
    )


def _group_by_slot(
    slots: np.ndarray, labels: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return indices grouped by slot, in slot order, and a mask of the groups with more than one distinct label."""
    order = np.argsort(slots)
    by_slot = runs(order, run_starts(slots[order]))
    slot_labels = by_slot.holding(labels[order])
    return by_slot, slot_labels.reduce(np.minimum) != slot_labels.reduce(np.maximum)
