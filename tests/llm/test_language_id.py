"""Test that Kneser-Ney models are normalized probability distributions and identify languages correctly."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import words
from tests.support import read_records, rows
from tillflow.llm import kneser_ney, queries
from tillflow.llm.language_id import fit_languages, identify_languages
from tillflow.llm.tables import read_table

SYLLABLES = {
    "soft": "la li lo ma mi mo na ni",
    "hard": "krz tak prt ruk zok dra",
    "greek": "λα μο νι κε ρυ",
}


def make_text(language: str, seed: int, n_words: int = 40) -> str:
    return " ".join(words(seed, n_words, SYLLABLES[language]))


def make_labelled_rows(*languages: str) -> list[dict]:
    return [
        {"text": make_text(language, seed), "lang": language}
        for language in languages
        for seed in range(60)
    ]


def trigrams(text: str) -> list[str]:
    padded_words = [f"  {word} " for word in re.findall("[a-zé]+", text.lower())]
    return [
        word[start : start + 3]
        for word in padded_words
        for start in range(len(word) - 2)
    ]


def reference_probability(counts: Counter, ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability using the standard recursive definition."""
    if not ngram:
        return 2**-kneser_ney.UNIFORM_BITS
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_vectorized_probabilities_match_reference():
    train_text = "The thin tin, the THREE-théatre and the hat"
    test_texts = ["then a tree", "zebra7é x", "the"]
    ngrams = kneser_ney.Ngrams.of(pa.array([train_text]), 3)
    model = kneser_ney.estimate(ngrams.characters, ngrams.counts())
    entropies, _ = kneser_ney.cross_entropies([model], pa.array(test_texts), 3)
    counts = Counter(trigrams(train_text))
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(counts, ngram))
                for ngram in trigrams(text)
            ]
        )
        for text in test_texts
    ]
    assert entropies[:, 0] == pytest.approx(expected, rel=1e-5)

    th_successors = np.array(
        [[ord("t"), ord("h"), code_point] for code_point in range(4096)], np.uint32
    )
    assert np.exp2(
        -kneser_ney.code_lengths([model], th_successors)
    ).sum() == pytest.approx(1)


def test_held_out_sample_documents_are_classified_correctly_and_accepted(spark, sample):
    true_labels = {row.doc_id: row.lang for row in read_records(sample, "documents")}
    predictions = [
        row
        for row in queries.language_predictions(spark, sample).collect()
        if row.held_out
    ]
    assert 0.28 < len(predictions) / len(true_labels) < 0.39
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.01
    assert all(0 <= row.score <= 1 for row in predictions)


def test_unknown_languages_and_texts_without_letters_are_rejected(
    spark, make_corpus, make_documents
):
    unusable_rows = [
        {"text": None, "lang": "soft"},
        {"text": "123", "lang": "digits"},
        {"text": make_text("greek", 1)},
    ]
    train_df = read_table(
        spark,
        make_corpus(documents=make_labelled_rows("soft", "hard") + unusable_rows),
        "documents",
    )
    identifier = fit_languages(train_df, max_ngrams=400)
    assert list(identifier.models) == ["hard", "soft"]
    assert all(
        100 < len(model[-1].ngrams) <= 200 for model in identifier.models.values()
    )

    known_lang_texts = [
        make_text("soft", 100, 200_000),
        make_text("hard", 100).upper(),
        "Lami!",
        "Lami!",
    ]
    texts = [
        *known_lang_texts,
        None,
        "",
        "12 + 3 ́",
        make_text("greek", 2),
        "quick brown foxes jump over lazy dogs " * 9,
    ]
    predictions = rows(
        identify_languages(make_documents(texts), identifier),
        "doc_id",
        "lang_pred",
        "rejected",
        "key",
    )
    assert [row[1] for row in predictions[:7]] == [
        "soft",
        "hard",
        "soft",
        "soft",
        "und",
        "und",
        "und",
    ]
    assert [row[2:] for row in predictions] == [(False, "extra")] * 4 + [
        (True, "extra")
    ] * 5
    assert {row[1] for row in predictions[7:]} <= {"soft", "hard"}


def test_held_out_documents_are_excluded_from_training(spark, make_corpus):
    held_out_id = 2
    corpus = make_corpus(
        documents=[
            {"doc_id": held_out_id, "text": "abc", "lang": "x"},
            {"doc_id": None, "text": "a"},
        ]
    )
    assert rows(queries.language_predictions(spark, corpus)) == [
        (None, False, "und", 0.0, True),
        (held_out_id, True, "und", 0.0, True),
    ]


def test_pruned_model_is_estimated_from_all_ngrams(spark, make_corpus):
    train_rows = make_labelled_rows("soft", "hard")
    identifier = fit_languages(
        read_table(spark, make_corpus(documents=train_rows), "documents"),
        max_ngrams=100,
    )
    for language in ("soft", "hard"):
        ngrams = kneser_ney.Ngrams.of(
            pa.array([row["text"] for row in train_rows if row["lang"] == language]), 5
        )
        pruned_model = identifier.models[language]
        full_model = kneser_ney.estimate(ngrams.characters, ngrams.counts())
        assert 0 < len(pruned_model[-1].ngrams) <= 50 < len(full_model[-1].ngrams)
        for pruned_level, full_level in zip(pruned_model, full_model, strict=True):
            expected_probs = full_level.discounted_shares[
                np.searchsorted(full_level.ngrams, pruned_level.ngrams)
            ]
            assert pruned_level.discounted_shares[:-1] == pytest.approx(expected_probs)
        for context in ngrams.characters[::10, :-1]:
            successors = np.column_stack(
                [np.tile(context, (4096, 1)), np.arange(4096, dtype=np.uint32)]
            )
            assert np.exp2(
                -kneser_ney.code_lengths([pruned_model], successors)
            ).sum() == pytest.approx(1)
