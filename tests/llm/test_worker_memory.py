"""Python workers hold a few megabytes of text at a time and release memory freed by earlier jobs to the OS."""

import mmap
import platform
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, words
from tests.support import rows, settings
from tillflow.llm import language_id, queries, shingles, tasks
from tillflow.llm.tables import MAX_BROADCAST_ROWS_SETTING, read_table
from tillflow.llm.tasks import SLICE_BYTES, slice_batches, text_slices

N_TEXTS = 1000


@pytest.fixture
def large_partition(spark, monkeypatch):
    """Return one partition with about 14 MB of identical texts. Tasks fail on batches over 2 * SLICE_BYTES."""

    def slice_with_size_check(texts: pa.Array) -> list[slice]:
        if texts.nbytes > 2 * SLICE_BYTES:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return text_slices(texts)

    for module in (language_id, shingles, tasks):
        monkeypatch.setattr(module, "text_slices", slice_with_size_check)
    ids = spark.range(N_TEXTS, numPartitions=1).toDF("doc_id")
    return ids.withColumns({"text": lit(random_text(1, 2000)), "lang": lit("xx")})


def test_language_fitting_and_filtering_use_small_batches(spark, large_partition):
    filtered_df = corpus_pipeline.keep_known_languages(spark, large_partition, "")
    assert rows(filtered_df, "doc_id") == [(doc_id,) for doc_id in range(N_TEXTS)]


def test_language_prediction_uses_small_batches(spark, large_partition, monkeypatch):
    monkeypatch.setattr(queries, "read_table", lambda *_: large_partition)
    assert (
        rows(queries.language_predictions(spark, ""), "lang_pred")
        == [("xx",)] * N_TEXTS
    )


def test_deduplication_uses_small_batches(spark, large_partition):
    assert rows(
        corpus_pipeline.keep_one_of_each_group(spark, large_partition, ""), "doc_id"
    ) == [(0,)]


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_materialized_predictions_join_back_to_correct_rows(
    spark, make_corpus, broadcast_rows
):
    texts = [
        random_text(100, 40),
        " ".join(words(1, 60, "λα μο νι κε ρυ")),
        *EDGE_CASE_TEXTS,
    ]
    documents = [
        *({"text": random_text(seed, 40), "lang": "xx"} for seed in range(60)),
        *(
            {"doc_id": doc_id, "text": text}
            for doc_id in (None, 0, 0)
            for text in texts
        ),
    ]
    docs = read_table(spark, make_corpus(documents=documents), "documents").withColumn(
        "digest", lit("extra")
    )
    identifier = language_id.fit_languages(docs)
    predictions_df = language_id.identify_languages(
        docs.select("text", struct("*").alias("row")), identifier
    )
    expected = rows(predictions_df.where(~col("rejected")).select("row.*"))
    assert 60 < len(expected) < len(documents)
    with settings(
        spark,
        {
            MAX_BROADCAST_ROWS_SETTING: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert rows(language_id.drop_unknown_languages(docs, identifier)) == expected


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="other C libraries have no call that trims the heap",
)
def test_task_releases_previously_freed_memory_on_start():
    def get_resident_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    # Fragment the heap: allocate 128 MB and keep a few scattered blocks so it cannot shrink from the top.
    blocks = [b"x" * size for size in [2**15] * 2**12]
    blocks[:] = blocks[::-64]
    rss_before = get_resident_bytes()
    next(slice_batches(iter([pa.record_batch({"text": ["a"]})])))
    assert rss_before - get_resident_bytes() > 2**26
