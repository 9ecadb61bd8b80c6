"""Language models are estimated on the executors in chunks, and the result is independent of chunk size."""

from dataclasses import astuple
from unittest.mock import patch

import numpy as np

from tests.llm.corpus import random_text
from tillflow.llm import language_id
from tillflow.llm.tables import read_table


def test_model_is_fitted_on_executors_and_independent_of_chunk_size(
    spark, make_corpus, monkeypatch
):
    corpus = make_corpus(
        documents=[{"text": random_text(seed, 40), "lang": "xx"} for seed in range(30)]
    )
    docs = read_table(spark, corpus, "documents")
    with patch.object(
        type(docs), "toArrow", side_effect=AssertionError("the n-grams were collected")
    ):
        baseline_model = language_id.fit_languages(
            docs, order=3, max_ngrams=10_000
        ).models["xx"]

    monkeypatch.setattr(language_id, "PIECE_NGRAMS", 1000)
    chunked_model = language_id.fit_languages(docs, order=3, max_ngrams=10_000).models[
        "xx"
    ]
    assert len(baseline_model) == 3
    for level, expected in zip(chunked_model, baseline_model, strict=True):
        for values, expected_values in zip(
            astuple(level), astuple(expected), strict=True
        ):
            np.testing.assert_array_equal(values, expected_values, strict=True)
