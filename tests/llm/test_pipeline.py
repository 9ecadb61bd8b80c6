"""Tests for running the pipeline stages in sequence and for handling empty input tables."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.corpus import random_text, texts_as_rows, words
from tests.support import rows
from tillflow.llm.fingerprints import add_fingerprints
from tillflow.llm.licenses import find_licenses
from tillflow.llm.tables import read_table


def test_each_stage_filters_or_upsamples_expected_documents(
    spark, make_corpus, tmp_path
):
    benchmark_text = random_text(999, 30)
    clean_texts = [random_text(seed, 60) for seed in range(200)]
    unknown_language_texts = [
        None,
        "",
        "1 2 3",
        " ".join(words(1, 60, "λα μο νι κε ρυ")),
    ]
    near_duplicates = [clean_texts[0].upper(), clean_texts[1] + " bako"]
    contaminated_texts = [f"{random_text(500, 40)} {benchmark_text}"]
    documents = [
        *(
            {"text": text, "lang": "xx", "source": "a" if i % 4 else None}
            for i, text in enumerate(clean_texts)
        ),
        *texts_as_rows(
            [*contaminated_texts, *near_duplicates, *unknown_language_texts]
        ),
        {"doc_id": 2, "text": clean_texts[2], "lang": "xx", "source": "a"},
    ]
    corpus = make_corpus(documents=documents, benchmark=texts_as_rows([benchmark_text]))

    docs, ids_by_stage = read_table(spark, corpus, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, corpus)
        assert result.dtypes == docs.dtypes
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = [row.doc_id for row in docs.collect()]

    assert sorted(ids_by_stage["language_id"]) == sorted([*range(203), 2])
    assert sorted(ids_by_stage["near_duplicates"]) == list(range(201))
    assert sorted(ids_by_stage["decontamination"]) == list(range(200))
    mixed_ids = ids_by_stage["source_mix"]
    assert (len(mixed_ids), sum(doc_id % 4 == 0 for doc_id in mixed_ids)) == (200, 133)
    written_rows = rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus), "start", "doc_id"
    )
    assert [doc_id for _, doc_id in written_rows] == mixed_ids != sorted(mixed_ids)


@pytest.mark.parametrize("operator", [add_fingerprints, find_licenses])
def test_license_scan_and_fingerprinting_run_no_python_on_executors(
    make_documents, operator
):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        result = operator(make_documents([]))
    assert result.isEmpty()
    for df in [result, *(call.args[0]._df for call in parquet_spy.call_args_list)]:
        assert not re.search(
            "Python|Arrow|Pandas|RDD|Cartesian",
            df._jdf.queryExecution().executedPlan().toString(),
        )
