"""Test sketch estimates against values computed from exact shingle sets."""

import pytest
from pyspark.sql.functions import col, least, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, words
from tests.llm.test_jaccard_join import shingles
from tests.support import rows
from tillflow.llm import fingerprints
from tillflow.llm.fingerprints import (
    add_fingerprints,
    estimate_containment,
    estimate_cardinality,
    merge_sketches_by_key,
    estimate_jaccard,
)


def test_estimates_are_exact_for_small_sets_and_within_tolerance_for_large_sets(spark):
    pairs = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        (None, "a"),
        ("É a", "é a"),
        ("ab c", "a bc"),
        (random_text(1, 40).upper(), random_text(1, 70)),
        (random_text(1, 30_000), random_text(1, 60_000)),
        (random_text(1, 4000) + " " + random_text(2, 4000), random_text(1, 8000)),
    ]
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    sketches_df = add_fingerprints(add_fingerprints(pairs_df), "other", "other")
    left, right = col("sketch"), col("other")
    estimates = sketches_df.select(
        estimate_jaccard(left, right),
        estimate_containment(left, right),
        estimate_cardinality(left),
    ).collect()
    for (left_text, right_text), (jaccard, containment, cardinality) in zip(
        pairs, estimates, strict=True
    ):
        a = shingles(left_text, 5)
        b = shingles(right_text, 5)
        tolerance = 0 if len(a | b) < fingerprints.SKETCH_SIZE else 0.15
        assert jaccard == pytest.approx(
            len(a & b) / len(a | b) if a | b else 1, abs=tolerance
        )
        assert containment == pytest.approx(
            len(a & b) / len(a) if a else 1, abs=tolerance
        )
        assert cardinality == pytest.approx(len(a), rel=2 * tolerance)


def test_merged_chunk_sketches_equal_full_document_sketch(make_documents):
    doc_words = words(1, 9000)
    chunks = [
        " ".join(doc_words[start : start + 1004]) for start in range(0, 9000, 1000)
    ]
    sketches_df = add_fingerprints(
        make_documents([None, " ".join(doc_words), *chunks, chunks[0], None])
    )
    merged = rows(
        merge_sketches_by_key(
            sketches_df.withColumn("key", least("doc_id", lit(2))), ["key"]
        )
    )
    assert [len(sketch) for _, sketch in merged] == [0, 128, 128]
    assert merged[1][1] == merged[2][1]
