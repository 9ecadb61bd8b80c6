"""Language identification with one Kneser-Ney character model per language.

Spark counts the n-grams of all labelled texts. A text is assigned the language with the lowest cross-entropy (bits per
character), and is rejected if that exceeds a threshold. The threshold is calibrated on held-out texts as the midpoint
between their cross-entropy under the true language and under the best other language, which simulates an unknown
language. Short texts have higher variance, so a margin is added that shrinks with the square root of the text length.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    floor,
    get,
    least,
    lit,
    log2,
    percentile,
    pmod,
    sha2,
    sqrt,
    substr,
    unhex,
    when,
    xxhash64,
)

from tillflow.llm import kneser_ney
from tillflow.llm.kneser_ney import UNIFORM_BITS, NgramLevel, Ngrams
from tillflow.llm.ragged import RaggedArray
from tillflow.llm.tables import broadcast_if_small
from tillflow.llm.tasks import (
    WorkerCachedBroadcast,
    map_texts,
    release_unused_memory,
    small_batches,
    text_slices,
    sanitize_text,
)
from tillflow.operators.relational import join_aggregate, union_all
from tillflow.sources.scratch import materialize, working_tables

UNDETERMINED = "und"

# One in this many labelled texts is held out for calibration. The final models are trained on all texts.
CALIBRATION_FOLDS = 10

# Minimum short-text margin: about three standard deviations of a single character's code length in bits.
MIN_ALLOWANCE = 8.0

# Each model level is estimated in chunks of about this many n-grams.
PIECE_NGRAMS = 2**14

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"

# N-gram counts over all texts and over the training split, which excludes held-out texts.
_COUNT_COLUMNS = ("uses", "uses_in_trial")

_CHARACTER_BYTES = 4


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and rejection thresholds.

    A text of n characters is accepted if its cross-entropy is at most `limit + allowance / sqrt(n)` bits per character.
    """

    order: int
    models: dict[str, list[NgramLevel]]
    limits: dict[str, float]
    allowance: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language, confidence score and rejection flag for each text."""
        entropies, lengths = kneser_ney.cross_entropies(
            list(self.models.values()), texts, self.order
        )
        sqrt_lengths = np.sqrt(np.maximum(lengths, 1))
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        threshold = (
            np.array([self.limits[language] for language in self.models])[best_index]
            + self.allowance / sqrt_lengths
        )

        # The threshold acts as an extra "unknown language" class. Scale by sqrt(n) as characters are highly correlated.
        class_entropies = np.column_stack([entropies, threshold])
        score = np.exp2(
            -np.logaddexp2.reduce(
                (min_entropy[:, None] - class_entropies) * sqrt_lengths[:, None], axis=1
            )
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([*self.models, UNDETERMINED]).take(
            np.where(has_letter, best_index, len(self.models))
        )
        columns = [labels, score * has_letter, ~has_letter | (min_entropy > threshold)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_languages(
    labelled_docs: DataFrame,
    order: int = 5,
    max_ngrams: int = 1_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train on all `(text, lang)` rows that have a label and at least one letter. Duplicate rows are each counted.

    `max_ngrams` caps the n-grams per order, which bounds the data collected and broadcast. It is split equally among
    languages, and each keeps its most frequent n-grams. Probabilities are estimated before pruning, and the pruned mass
    backs off to lower orders. `false_rejection_rate` is the fraction of held-out texts that the thresholds may reject.
    """
    examples = labelled_docs.where(col("lang").isNotNull()).select(
        sanitize_text("text").alias("text"),
        col("lang").cast("string"),
        # Split by text hash so that duplicates cannot leak across splits and make the calibration too optimistic.
        (pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0).alias("held_out"),
    )
    with working_tables(labelled_docs.sparkSession), small_batches(
        labelled_docs.sparkSession
    ):
        counts = materialize(
            _add_lower_order_counts(materialize(_count_ngrams(examples, order)), order)
        )
        models, calibration_models = _estimate_models(counts, order, max_ngrams)
        thresholds, margin = _calibrate(
            examples.where("held_out"), calibration_models, order, false_rejection_rate
        )
    return LanguageIdentifier(
        order, models, dict.fromkeys(models, UNIFORM_BITS) | thresholds, margin
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its confidence `score` from 0 to 1, and a `rejected` flag for texts in no known language.

    Predictions use only the `text` column, without truncation. Rejected texts still report their best language, and
    ties are broken by language name. Null texts and texts without letters are rejected as `und` with score 0, as are
    all texts if the identifier has no models. Rows are scored independently, so duplicates are preserved and empty
    input gives an empty result. Other columns pass through; existing columns with these three names are overwritten.
    """
    if not identifier.models:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0), "rejected": lit(True)}
        )
    broadcast_identifier = WorkerCachedBroadcast(docs.sparkSession, lambda: identifier)
    prediction = map_texts(
        lambda texts: broadcast_identifier.get().judge(texts), text, _PREDICTION_SCHEMA
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_unknown_languages(
    docs: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Drop the rows of `docs` whose text is rejected by `identify_languages`, preserving all columns.

    Texts are scored eagerly in small batches, so reading the result runs no Python UDFs. Predictions depend only on
    the text, and its SHA-256 is used as the join key because ids may be duplicated or null.
    """
    digest = unhex(sha2(sanitize_text("text"), 256))
    predictions = identify_languages(docs.select("text"), identifier)
    with small_batches(docs.sparkSession):
        rejected = broadcast_if_small(
            predictions.where("rejected").select(digest.alias("digest")).distinct()
        )
    return docs.join(rejected, digest == rejected["digest"], "left_anti")


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, over all texts (`uses`) and over the training split (`uses_in_trial`)."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        for batch in batches:
            for group in (
                pa.table(batch)
                .group_by(["lang", "held_out"], use_threads=False)
                .aggregate([])
                .to_pylist()
            ):
                in_group = (pc.field("lang") == group["lang"]) & (
                    pc.field("held_out") == group["held_out"]
                )
                texts = pa.table(batch).filter(in_group)["text"].combine_chunks()
                for text_slice in text_slices(texts):
                    ngrams = Ngrams.of(texts[text_slice], order)
                    size = len(ngrams.characters)
                    yield pa.record_batch(
                        {
                            **{
                                name: pa.repeat(value, size)
                                for name, value in group.items()
                            },
                            "ngram": RaggedArray.of(
                                ngrams.characters.ravel(), np.full(size, order)
                            ).to_bytes(),
                            "uses": ngrams.counts(),
                        }
                    )

    partial_counts = examples.mapInArrow(
        count_partition_ngrams,
        "lang string, held_out boolean, ngram binary, uses bigint",
    )
    return partial_counts.groupBy("lang", "ngram").agg(
        F.sum("uses").alias("uses"),
        F.sum(when(col("held_out"), 0).otherwise(col("uses"))).alias("uses_in_trial"),
    )


def _add_lower_order_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return counts for every n-gram `length`. Lower orders use continuation counts (distinct preceding characters)."""
    levels = [counts]
    for _ in range(order - 1):
        suffixes = levels[-1].groupBy(
            "lang", substr("ngram", lit(_CHARACTER_BYTES + 1)).alias("ngram")
        )
        levels.append(
            suffixes.agg(
                *(count_if(col(name) > 0).alias(name) for name in _COUNT_COLUMNS)
            )
        )
    return union_all(
        level.withColumn("length", lit(order - i)) for i, level in enumerate(levels)
    )


def _keep_top_ngrams(counts: DataFrame, share: int) -> DataFrame:
    """Keep at most `share` of the most frequent n-grams per language and length.

    Cutoffs come from a histogram, which avoids shuffling all n-grams of a level into a single task.
    """
    level_keys = ["lang", "length"]
    # Eight buckets per doubling keep the histogram small. Hash-based jitter spreads tied counts across buckets.
    bucket = floor(8 * log2(col("uses") + pmod(xxhash64("ngram"), lit(64)) / 64))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*level_keys).orderBy(desc("standing"))
    )
    histogram = (
        counts.groupBy(*level_keys, bucket.alias("standing"))
        .count()
        .withColumn("commoner", cumulative_count)
    )
    cutoffs = (
        histogram.where(col("commoner") <= share)
        .groupBy(*level_keys)
        .agg(F.min("standing").alias("cutoff"))
    )
    return (
        counts.join(broadcast(cutoffs), level_keys)
        .where(bucket >= col("cutoff"))
        .drop("cutoff")
    )


def _estimate_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> list[dict[str, list[NgramLevel]]]:
    """Estimate per-language models for each of `_COUNT_COLUMNS`. Discounts and context totals use unpruned counts."""
    count_aggs = [
        array(
            *(
                count_if(condition)
                for condition in (col(name) > 0, col(name) == 1, col(name) == 2)
            )
        ).alias(name)
        for name in _COUNT_COLUMNS
    ]
    level_stats = {
        (row.lang, row.length): row
        for row in counts.groupBy("lang", "length").agg(*count_aggs).collect()
    }
    languages = sorted({language for language, _ in level_stats})

    counts = counts.withColumn(
        "context", substr("ngram", lit(1), _CHARACTER_BYTES * (col("length") - 1))
    )
    context_totals = counts.groupBy("lang", "context").agg(
        *(F.sum(name).alias(f"total_{name}") for name in _COUNT_COLUMNS)
    )
    max_per_language = max_ngrams // max(1, len(languages))
    top_ngrams = join_aggregate(
        _keep_top_ngrams(counts, max_per_language),
        context_totals,
        ["lang", "context"],
        "inner",
    )

    discounts = {}
    for name, language, length in product(
        _COUNT_COLUMNS, languages, range(1, order + 1)
    ):
        n_observed, n1, n2 = level_stats[language, length][name]
        if n_observed:
            discounts[name, language, length] = kneser_ney.estimate_discount(n1, n2)

    chunks = defaultdict(list)
    models = {name: {} for name in _COUNT_COLUMNS}
    for name, language, length, chunk in _serialize_level_chunks(
        top_ngrams, discounts, max_per_language // PIECE_NGRAMS + 1
    ).toLocalIterator():
        chunks[name, language, length].append(NgramLevel(**pickle.loads(chunk)))
    for name, language, length in discounts:
        models[name].setdefault(language, []).append(
            NgramLevel.merged(chunks.pop((name, language, length), []))
        )
    return list(models.values())


def _serialize_level_chunks(
    kept: DataFrame, discounts: dict[tuple[str, str, int], float], n_chunks: int
) -> DataFrame:
    """Build each level as pickled chunks partitioned by context, which use far less memory than the n-gram rows."""

    def estimate_chunk(ngrams: pa.Table) -> pa.Table:
        language = ngrams["lang"][0].as_py()
        length = ngrams["length"][0].as_py()
        characters = RaggedArray.of_bytes(
            ngrams["ngram"].combine_chunks(), np.uint32
        ).values.reshape(-1, length)
        chunks = []
        for name in _COUNT_COLUMNS:
            counts = ngrams[name].to_numpy()
            context_totals = ngrams[f"total_{name}"].to_numpy()
            observed = counts > 0
            if observed.any():
                level = NgramLevel.of(
                    characters[observed],
                    counts[observed],
                    context_totals[observed],
                    discounts[name, language, length],
                )
                chunks.append(
                    {
                        "name": name,
                        "lang": language,
                        "length": length,
                        "piece": pickle.dumps(vars(level)),
                    }
                )
        return pa.Table.from_pylist(chunks)

    chunked = kept.withColumn("number", pmod(xxhash64("context"), lit(n_chunks))).drop(
        "context"
    )
    groups = chunked.groupBy("lang", "length", "number")
    return materialize(
        groups.applyInArrow(
            estimate_chunk, "name string, lang string, length bigint, piece binary"
        )
    )


def _calibrate(
    held_out: DataFrame,
    models: dict[str, list[NgramLevel]],
    order: int,
    false_rejection_rate: float,
) -> tuple[dict[str, float], float]:
    """Return the rejection threshold for each language with held-out texts, and the short-text margin."""
    if not models:
        return {}, MIN_ALLOWANCE
    broadcast_models = WorkerCachedBroadcast(
        held_out.sparkSession, lambda: list(models.values())
    )

    def score_texts(texts: pa.Array) -> pa.StructArray:
        entropies, lengths = kneser_ney.cross_entropies(
            broadcast_models.get(), texts, order
        )
        entropies_by_text = RaggedArray.of(
            entropies.ravel(), np.full(len(entropies), entropies.shape[1])
        )
        return pa.StructArray.from_arrays(
            [entropies_by_text.to_lists(), lengths], ["bits", "length"]
        )

    scored = materialize(
        held_out.where(col("lang").isin(list(models)))
        .select(
            "lang",
            map_texts(score_texts, "text", "bits array<double>, length bigint").alias(
                "cost"
            ),
        )
        .select("lang", "cost.*")
    ).where(col("length") > 0)

    label_index = array_position(lit(list(models)), col("lang")).cast("int") - 1
    min_other_entropy = least(
        array_min(F.filter("bits", lambda _, i: i != label_index)), lit(UNIFORM_BITS)
    )
    thresholds = scored.groupBy("lang").agg(
        F.round(avg((get("bits", label_index) + min_other_entropy) / 2), 3).alias(
            "limit"
        )
    )
    required_margin = (array_min("bits") - col("limit")) * sqrt("length")
    # Round up to integers to keep the aggregation state of the exact percentile small.
    margin = join_aggregate(scored, thresholds, "lang").agg(
        percentile(ceil(required_margin), 1 - false_rejection_rate)
    )
    return dict(thresholds.collect()), max(MIN_ALLOWANCE, margin.first()[0] or 0)
