"""Test that decontamination detects exact and fuzzy matches of benchmark items without false positives."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, texts_as_rows, words
from tests.support import rows
from tillflow.llm import queries
from tillflow.llm.alignment import align
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.ragged import RaggedArray
from tillflow.llm.tables import read_table


def smith_waterman_score(pattern: list, window: list) -> int:
    """Compute the Smith-Waterman local alignment score (scalar reference implementation)."""
    best_score, prev_row = 0, [0] * (len(window) + 1)
    for word in pattern:
        row = [0]
        for j, window_word in enumerate(window):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if word == window_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@given(st.lists(st.tuples(*[st.lists(st.integers(0, 3), max_size=14)] * 2), max_size=6))
def test_vectorized_alignment_matches_scalar_reference(pairs):
    alignments = align(
        RaggedArray.of_lists([pair[0] for pair in pairs]),
        RaggedArray.of_lists([pair[1] for pair in pairs]),
    )
    for (pattern, window), score, start, end in zip(pairs, *alignments, strict=True):
        assert (
            score
            == smith_waterman_score(pattern, window)
            == smith_waterman_score(pattern, window[start:end])
        )
        assert score == 0 or score > smith_waterman_score(
            pattern, window[start + 1 : end]
        )


def apply_random_edits(
    item: list[str], edit_rate: float, rng: random.Random
) -> list[str]:
    edits = ([], ["other"], ["more", "words"])
    return [
        new_word
        for word in item
        for new_word in (rng.choice(edits) if rng.random() < edit_rate else [word])
    ]


@pytest.mark.parametrize("block_chars", [700, 10**6])
def test_contamination_matches_brute_force_alignment(spark, make_corpus, block_chars):
    rng = random.Random(1)
    items = [words(seed, 20 + 5 * seed) for seed in range(6)]
    docs = [
        words(100 + doc_id, 30)
        + apply_random_edits(items[doc_id % 6], doc_id / 100, rng)
        + words(200 + doc_id, 20)
        for doc_id in range(70)
    ]
    scores = {
        (d, i): smith_waterman_score(item, doc)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    }
    expected = [
        (d, i, score) for (d, i), score in scores.items() if score >= len(items[i])
    ]
    assert 20 < len(expected) < 60

    tables = {"documents": docs, "benchmark": items}
    corpus = make_corpus(
        **{
            name: texts_as_rows(list(map(" ".join, texts)))
            for name, texts in tables.items()
        }
    )
    matches_df = find_contamination(
        *(read_table(spark, corpus, name) for name in tables), block_chars=block_chars
    )
    assert rows(matches_df, "doc_id", "item_id", "score") == expected


def test_handles_edge_cases_long_texts_and_many_duplicates(spark, make_corpus):
    item = random_text(1, 30)
    long_item = words(2, 20_000)
    cjk_item = "".join(map(chr, range(0x4E00, 0x4E20)))
    texts = [
        f"{random_text(3, 200_000)} {item.upper().replace(' ', ', ')}",
        " ".join(long_item[12_270:12_300]),
        f"前{cjk_item}。",
        " ".join(item.split()[:9]),
        *EDGE_CASE_TEXTS,
    ]
    duplicates = [
        {"doc_id": doc_id, "text": item} for doc_id in [None, 99, *range(99, 3000)]
    ]
    items = texts_as_rows([item, " ".join(long_item), cjk_item, None, "", "a"]) + [
        {"item_id": 0, "text": item}
    ]
    result = rows(
        queries.benchmark_leaks(
            spark,
            make_corpus(documents=texts_as_rows(texts) + duplicates, benchmark=items),
        )
    )
    assert result == [
        (None, 0, 1.0, 60, 0, 30),
        (0, 0, 1.0, 60, 200_000, 200_030),
        (1, 1, 30 / 256, 60, 0, 30),
        (2, 2, 1.0, 64, 1, 33),
        *((doc_id, 0, 1.0, 60, 0, 30) for doc_id in range(99, 3000)),
    ]


def get_leak_scores(
    spark, make_corpus, docs: list[list[str]], items: list[list[str]]
) -> list[tuple]:
    tables = {"documents": docs, "benchmark": items}
    corpus = make_corpus(
        **{
            name: texts_as_rows(list(map(" ".join, texts)))
            for name, texts in tables.items()
        }
    )
    return rows(queries.benchmark_leaks(spark, corpus), "doc_id", "item_id", "score")


def test_shared_passage_matches_every_item_containing_it(spark, make_corpus):
    passage = words(1, 100)
    prefix = words(2, 15)
    suffix = words(3, 15)
    items = [passage + words(10 + index, 10) for index in range(17)]
    items += [[*prefix, str(index), *suffix] for index in range(40)]
    docs = [
        words(4, 20) + passage + words(5, 20),
        [*prefix, "changed", *suffix],
        items[3],
        words(6, 100),
    ]
    scores = {
        (d, i): smith_waterman_score(item, doc)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    }
    expected = [
        (d, i, score)
        for (d, i), score in scores.items()
        if score >= min(len(items[i]), 50)
    ]
    assert len(expected) == 17 + 40 + 17
    assert get_leak_scores(spark, make_corpus, docs, items) == expected


def test_detects_every_13_gram_overlap_even_with_frequent_words(spark, make_corpus):
    common_words = [f"common{index}" for index in range(15)]
    item = words(1, 30) + common_words + words(2, 30)
    excerpts = [
        ["before", *item[start : start + 13], "after"]
        for start in range(len(item) - 12)
    ]
    clean_docs = [
        item[:12],
        [*item[:10], "other", *item[11:21]],
        common_words[::-1] * 20_000,
    ]
    expected = [(doc_id, 0, 26) for doc_id in range(len(excerpts))]
    assert (
        get_leak_scores(spark, make_corpus, excerpts + clean_docs, [item]) == expected
    )


def test_benchmark_is_not_collected_to_driver(spark, make_corpus, monkeypatch):
    items = [random_text(seed, 30) for seed in range(300)]
    corpus = make_corpus(
        documents=texts_as_rows(items[::100]), benchmark=texts_as_rows(items)
    )
    dataframe_cls = type(spark.range(0))
    collected_dtypes = set()

    def spy_on(action):
        def wrapper(df, *args, **kwargs):
            collected_dtypes.update(dtype for _, dtype in df.dtypes)
            return action(df, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(dataframe_cls, name, spy_on(getattr(dataframe_cls, name)))
        matches_df = queries.benchmark_leaks(spark, corpus)
    assert collected_dtypes <= {"int", "bigint"}
    assert rows(matches_df, "doc_id", "item_id", "score") == [
        (0, 0, 60),
        (1, 100, 60),
        (2, 200, 60),
    ]
