"""Detect exact and edited copies of benchmark items in training documents using rare seeds and local alignment.

Texts are tokenized into lowercase alphanumeric words. The first pass over the corpus counts occurrences of the
benchmark's words to estimate the rarity of each benchmark n-gram. Rarity is based on word frequencies rather than
n-gram frequencies, because a widely leaked item would otherwise look common and go undetected. The second pass joins
the corpus n-grams to the rare ones and aligns the text around each hit with the corresponding item.

Passages, word counts and seeds are DataFrames, so the benchmark can be of any size. Bloom filters of its words and
seeds are applied map-side, so only the words around candidate hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substr,
)

from tillflow.llm.alignment import MATCH_SCORE, align
from tillflow.llm.hash_filter import BloomFilter
from tillflow.llm.ragged import RaggedArray, chunk_by_size, run_starts, runs
from tillflow.llm.tables import broadcast_if_small, exclude_documents
from tillflow.llm.tasks import (
    WorkerCachedBroadcast,
    slice_batches,
    small_batches,
    sanitize_text,
)
from tillflow.llm.words import (
    normalize_code_points,
    ngram_hashes,
    splitmix64,
    split_words,
)
from tillflow.sources.scratch import materialize, working_tables

# Longer items are split into overlapping passages, which keeps alignment cost linear in item length.
PASSAGE_WORDS = 256
PASSAGE_STRIDE = 192

# Smoothing prior added to the total word count, so that a few occurrences do not make a word look common.
PRIOR_WORDS = 1_000_000

# Hits share an excerpt only within a block of this many words of a document, which bounds the row size.
_EXCERPT_WORDS = 2048

# An alignment with a positive score spans less than this multiple of its passage's length.
_WINDOW_RADIUS_FACTOR = MATCH_SCORE + 1

# Words are stored as 64-bit hashes. In documents, 0 marks a word outside the benchmark vocabulary.
_WORD_BYTES = 8

# Kana and Chinese characters are written without spaces, so each counts as a word.
_CJK_CODE_POINT_RANGE = (0x3040, 0x9FFF)

_EXCERPT_SCHEMA = "doc_id bigint, first_word bigint, words binary, seed array<bigint>, place array<int>"
_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, similarity double, score bigint, first_word bigint, end_word bigint,"
    " is_copy boolean"
)


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for selecting seeds and classifying an alignment as a copy.

    A seed is an n-gram of `seed_words` words whose probability is below `2 ** -seed_bits` or its passage's average.
    An alignment is a copy if its score, measured in matched words, reaches `min_similarity` of the passage length or
    `enough_words`. It must also reach `least_words`, unless the item is shorter than that and copied in full. An exact
    match of `exact_words` consecutive words is also a copy, regardless of item length or word frequency.
    """

    seed_words: int = 3
    seed_bits: float = 22.0
    min_similarity: float = 0.5
    least_words: int = 10
    enough_words: int = 25
    exact_words: int = 13

    def required_scores(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum score of a copy for each passage length, absent an exact match of `exact_words` words."""
        required_words = np.clip(
            self.min_similarity * lengths, self.least_words, self.enough_words
        )
        return np.ceil(MATCH_SCORE * np.minimum(required_words, lengths)).astype(
            np.int64
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds | None = None,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return one row per document `(doc_id, text)` and benchmark item `(item_id, text)` that it contains a copy of.

    The remaining columns describe the pair's best alignment: `score` (2 per matching word, -1 per substitution,
    insertion or deletion), `similarity` (1 for a full copy) and the document word range `[first_word, end_word)`. Ties
    go to the earliest alignment. Texts are never truncated. Null and empty texts, and items shorter than a seed, never
    match. Rows with the same id, including null, are grouped together. The result is empty if either input is empty.
    Extra input columns are ignored. `block_chars` limits how much item text a task splits into passages at a time.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    ).distinct()
    alignment_cols = ("similarity", "score", "first_word", "end_word")
    best_match = min_by(
        struct(*alignment_cols),
        struct(-col("score"), "end_word", -col("first_word"), "similarity"),
    )
    with working_tables(docs.sparkSession) as persist_result, small_batches(
        docs.sparkSession
    ):
        matches = _search_passages(
            texts,
            _split_into_passages(items, block_chars),
            thresholds or MatchThresholds(),
        )
        pairs = matches.groupBy("doc_id", "item_id").agg(
            best_match.alias("best"), bool_or("is_copy").alias("is_copy")
        )
        return persist_result(
            pairs.where("is_copy").select("doc_id", "item_id", "best.*")
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds | None = None
) -> DataFrame:
    """Drop the rows of `docs` whose id is reported by `find_contamination`, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, thresholds))


def _split_into_passages(items: DataFrame, block_chars: int) -> DataFrame:
    """Split items into overlapping passages with unique ids. An item of up to `PASSAGE_WORDS` words is one passage."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for block in chunk_by_size(
                pc.utf8_length(batch["text"]).to_numpy(), block_chars
            ):
                token_ids, hashes = _hash_words(batch["text"][block])
                words = token_ids.expanded(hashes)
                last_start = np.maximum(words.lengths() - PASSAGE_WORDS, 0)
                steps = RaggedArray.ranges(
                    np.zeros_like(last_start), -(-last_start // PASSAGE_STRIDE) + 1
                )
                item_idx = steps.row_numbers()
                starts = words.offsets[item_idx] + np.minimum(
                    steps.values * PASSAGE_STRIDE, last_start[item_idx]
                )
                positions = RaggedArray.ranges(
                    starts, (words.lengths() - last_start)[item_idx]
                )
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"][block].take(item_idx),
                        "pattern": positions.holding(
                            words.values[positions.values]
                        ).to_lists(),
                    }
                )

    passages = items.mapInArrow(split_items, "item_id bigint, pattern array<bigint>")
    return materialize(passages.withColumn("passage", monotonically_increasing_id()))


def _search_passages(
    texts: DataFrame, passages: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Find seed hits in the corpus and align each passage with the text around its hits."""
    n_words, max_length = (
        size or 0
        for size in passages.agg(
            F.sum(F.size("pattern")), F.max(F.size("pattern"))
        ).first()
    )
    vocab_filter = _broadcast_bloom_filter(passages.select(explode("pattern")), n_words)
    seeds = broadcast_if_small(
        _select_seeds(
            passages, _count_word_frequencies(texts, vocab_filter), thresholds
        )
    )
    seed_filter = _broadcast_bloom_filter(seeds.select("seed"), n_words)
    excerpts = _extract_excerpts(
        texts,
        vocab_filter,
        seed_filter,
        thresholds.seed_words,
        _WINDOW_RADIUS_FACTOR * max_length,
    )
    vocab_filter.release()
    seed_filter.release()

    hits = excerpts.select("excerpt", inline(arrays_zip("seed", "place"))).join(
        seeds, "seed"
    )
    spans = hits.groupBy("excerpt", "passage").agg(
        greatest(F.min(col("place") - col("reach")), lit(0)).alias("low"),
        F.max(col("place") + col("reach")).alias("high"),
    )
    window_words = substr(
        "words", _WORD_BYTES * col("low") + 1, _WORD_BYTES * (col("high") - col("low"))
    )
    windows = spans.join(excerpts, "excerpt").select(
        "doc_id",
        "passage",
        (col("first_word") + col("low")).alias("first_word"),
        window_words.alias("words"),
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _align_windows(batch, thresholds)
            for batch in slice_batches(batches, "words")
        )

    return windows.join(passages, "passage").mapInArrow(align_batches, _MATCH_SCHEMA)


def _broadcast_bloom_filter(
    hashes: DataFrame, expected_items: int
) -> WorkerCachedBroadcast:
    bloom_filter = BloomFilter.of(hashes, expected_items)
    return WorkerCachedBroadcast(hashes.sparkSession, lambda: bloom_filter)


def _count_word_frequencies(
    texts: DataFrame, vocab_filter: WorkerCachedBroadcast
) -> DataFrame:
    """Count the occurrences of each vocabulary word in the corpus. Out-of-vocabulary words share a single count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, hashes = _known_words(batch["text"], vocab_filter.get())
            counts = hashes.spread(np.bincount(token_ids.values, minlength=len(hashes)))
            words, word_idx = np.unique(hashes.values, return_inverse=True)
            yield pa.record_batch(
                {"word": words, "uses": np.bincount(word_idx, counts).astype(np.int64)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word bigint, uses bigint"
    )
    return broadcast_if_small(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )


def _select_seeds(
    passages: DataFrame, word_counts: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Select each passage's rare n-grams as seeds, even if others share them. A passage with n-grams gets at least one."""
    n_words = (word_counts.agg(F.sum("uses")).first()[0] or 0) + PRIOR_WORDS

    def select_rare_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words = _to_ragged_array(batch["word"])
            word_surprisal = -np.log2(
                (_to_ragged_array(batch["uses"]).values + 1) / n_words
            )
            starts, hashes = _hash_known_ngrams(words, thresholds.seed_words)
            surprisal = np.floor(
                word_surprisal[starts[:, None] + np.arange(thresholds.seed_words)].sum(
                    axis=1
                )
            )
            by_passage = RaggedArray(surprisal, np.searchsorted(starts, words.offsets))

            mean_surprisal = by_passage.reduce(np.add) / np.maximum(
                by_passage.lengths(), 1
            )
            is_seed = surprisal >= by_passage.spread(
                np.minimum(mean_surprisal, thresholds.seed_bits)
            )
            is_seed[_find_minimizers(by_passage, thresholds)] = True
            passage_idx = by_passage.row_numbers()[is_seed]
            yield pa.record_batch(
                {
                    "seed": hashes[is_seed],
                    "passage": batch["passage"].take(passage_idx),
                    "reach": (
                        _WINDOW_RADIUS_FACTOR * words.lengths()[passage_idx]
                    ).astype(np.int32),
                }
            )

    passage_words = passages.select(
        "passage", posexplode("pattern").alias("place", "word")
    ).join(word_counts, "word", "left")
    ordered_words = sort_array(
        collect_list(struct("place", "word", coalesce("uses", lit(0)).alias("uses")))
    )
    with_counts = (
        passage_words.groupBy("passage")
        .agg(ordered_words.alias("words"))
        .select("passage", "words.word", "words.uses")
    )
    return with_counts.mapInArrow(
        select_rare_ngrams, "seed bigint, passage bigint, reach int"
    )


def _extract_excerpts(
    texts: DataFrame,
    vocab_filter: WorkerCachedBroadcast,
    seed_filter: WorkerCachedBroadcast,
    ngram_size: int,
    radius: int,
) -> DataFrame:
    """Extract excerpts with unique ids around candidate seed hits, wide enough for any alignment through a hit."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, word_hashes = _known_words(batch["text"], vocab_filter.get())
            words = token_ids.expanded(word_hashes)
            starts, hashes = _hash_known_ngrams(words, ngram_size)
            is_hit = seed_filter.get().may_hold(hashes)
            starts, hashes = starts[is_hit], hashes[is_hit]

            doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
            is_new_excerpt = run_starts(
                doc_idx, (starts - words.offsets[doc_idx]) // _EXCERPT_WORDS
            )
            is_new_excerpt |= starts - np.roll(starts, 1) > 2 * radius
            hits = runs(starts, is_new_excerpt)
            doc_idx = doc_idx[is_new_excerpt]
            low = np.maximum(starts[is_new_excerpt] - radius, words.offsets[doc_idx])
            positions = RaggedArray.ranges(
                low,
                np.minimum(hits.reduce(np.maximum) + radius, words.offsets[doc_idx + 1])
                - low,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "first_word": low - words.offsets[doc_idx],
                    "words": positions.holding(
                        words.values[positions.values]
                    ).to_bytes(),
                    "seed": hits.holding(hashes).to_lists(),
                    "place": hits.holding(
                        (starts - hits.spread(low)).astype(np.int32)
                    ).to_lists(),
                }
            )

    return materialize(
        texts.mapInArrow(scan_batches, _EXCERPT_SCHEMA).withColumn(
            "excerpt", monotonically_increasing_id()
        )
    )


def _align_windows(
    windows: pa.RecordBatch, thresholds: MatchThresholds
) -> pa.RecordBatch:
    """Return the best alignment of each window with its passage, dropping those that score too low to be a copy."""
    patterns = _to_ragged_array(windows["pattern"])
    texts = RaggedArray.of_bytes(windows["words"], np.int64)
    required_scores = thresholds.required_scores(patterns.lengths())
    min_scores = np.minimum(required_scores, MATCH_SCORE * thresholds.exact_words)

    # Prune before aligning: the number of passage words found in the window is an upper bound on the matches.
    candidates = np.flatnonzero(
        MATCH_SCORE * _count_shared_ngrams(patterns, texts, 1) >= min_scores
    )
    windows = windows.take(candidates)
    patterns = patterns.take(candidates)
    texts = texts.take(candidates)
    alignments = align(patterns, texts)
    return pa.record_batch(
        {
            "doc_id": windows["doc_id"],
            "item_id": windows["item_id"],
            "similarity": alignments.score / (MATCH_SCORE * patterns.lengths()),
            "score": alignments.score,
            "first_word": windows["first_word"].to_numpy() + alignments.start,
            "end_word": windows["first_word"].to_numpy() + alignments.end,
            "is_copy": (alignments.score >= required_scores[candidates])
            | (_count_shared_ngrams(patterns, texts, thresholds.exact_words) > 0),
        }
    ).filter(alignments.score >= min_scores[candidates])


def _to_ragged_array(lists: pa.ListArray) -> RaggedArray:
    return RaggedArray.of(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())


def _hash_words(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the ids of each text's whitespace-separated tokens, and the word hashes of each distinct token."""
    token_ids, distinct_tokens = split_words(texts)
    characters = normalize_code_points(distinct_tokens, "LMN")
    code_points = characters.values
    is_cjk = (code_points >= _CJK_CODE_POINT_RANGE[0]) & (
        code_points <= _CJK_CODE_POINT_RANGE[1]
    )
    is_word_start = (code_points != 0) & (
        is_cjk | np.roll((code_points == 0) | is_cjk, 1)
    )

    words = runs(
        code_points[code_points != 0].astype(np.int64), is_word_start[code_points != 0]
    )
    positions = np.arange(len(words.values)) - words.spread(words.offsets[:-1])
    hashes = words.holding(
        splitmix64((positions << 32 | words.values).view(np.uint64))
    ).reduce(np.add)
    return token_ids, RaggedArray(
        hashes.view(np.int64), characters.where(is_word_start).offsets
    )


def _known_words(
    texts: pa.Array, vocab_filter: BloomFilter
) -> tuple[RaggedArray, RaggedArray]:
    """Hash words like `_hash_words`, using 0 for words that are definitely out of vocabulary."""
    token_ids, hashes = _hash_words(texts)
    return token_ids, hashes.holding(
        hashes.values * vocab_filter.may_hold(hashes.values)
    )


def _hash_known_ngrams(
    words: RaggedArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each n-gram whose words are all in the vocabulary."""
    hashes, is_known = ngram_hashes(
        words.holding(words.values.view(np.uint64)), ngram_size
    )
    for offset in range(ngram_size):
        is_known &= np.roll(words.values != 0, -offset)
    return np.flatnonzero(is_known), hashes[is_known].view(np.int64)


def _find_minimizers(surprisal: RaggedArray, thresholds: MatchThresholds) -> np.ndarray:
    """Return the index of the rarest n-gram in each window of `exact_words` words, so that every window has a seed."""
    window_size = max(1, thresholds.exact_words - thresholds.seed_words + 1)
    window_starts = RaggedArray.ranges(
        surprisal.offsets[:-1], np.maximum(surprisal.lengths() - window_size + 1, 0)
    ).values
    return window_starts + surprisal.values[
        window_starts[:, None] + np.arange(window_size)
    ].argmax(axis=1)


def _count_shared_ngrams(
    patterns: RaggedArray, texts: RaggedArray, ngram_size: int
) -> np.ndarray:
    """Count the n-grams of each pattern that occur in the text at the same index."""

    def hash_ngrams_by_row(words: RaggedArray) -> RaggedArray:
        starts, hashes = _hash_known_ngrams(words, ngram_size)
        by_row = RaggedArray(hashes, np.searchsorted(starts, words.offsets))
        return by_row.holding(hashes + by_row.row_numbers())

    pattern_ngrams = hash_ngrams_by_row(patterns)
    is_shared = pc.is_in(
        pa.array(pattern_ngrams.values), pa.array(hash_ngrams_by_row(texts).values)
    )
    return pattern_ngrams.where(is_shared.to_numpy(zero_copy_only=False)).lengths()
