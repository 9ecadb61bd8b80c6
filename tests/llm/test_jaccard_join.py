"""Test that the Jaccard similarity join returns the same pairs as a brute-force all-pairs comparison."""

import random
from itertools import chain, combinations

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, texts_as_rows, words
from tests.support import assert_rows, rows, settings
from tillflow.llm import jaccard_join, queries
from tillflow.llm.tables import MAX_BROADCAST_ROWS_SETTING, read_table


def shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + bool(tokens))
    )


def links(shingle_sets: list[frozenset], threshold_pct: int) -> list[tuple]:
    shingle_ids = {
        shingle: index
        for index, shingle in enumerate(dict.fromkeys(chain(*shingle_sets)))
    }
    masks = list(
        enumerate(
            sum(1 << shingle_ids[shingle] for shingle in shingle_set)
            for shingle_set in shingle_sets
        )
    )
    pairs = (
        (a, b, (x & y).bit_count(), (x | y).bit_count())
        for (a, x), (b, y) in combinations(masks, 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= threshold_pct * union
    ]


def reference_components(
    shingle_sets: list[frozenset], threshold_pct: int
) -> list[tuple]:
    labels = list(range(len(shingle_sets)))
    for a, b, _ in links(shingle_sets, threshold_pct):
        labels_to_merge = {labels[a], labels[b]}
        labels = [
            min(labels_to_merge) if label in labels_to_merge else label
            for label in labels
        ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate chains of near duplicates, with edits from a small vocabulary so many pairs fall near the threshold."""
    rng = random.Random(3)
    docs = [words(seed, 8 + 9 * seed) for seed in range(10)]
    for _ in range(260):
        doc = list(rng.choice(docs))
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(doc))
            doc[position : position + rng.randint(0, 3)] = rng.choices(
                "xyZz", k=rng.randint(0, 2)
            )
        docs.append(doc)
    rng.shuffle(docs)
    return [" ".join(doc) for doc in docs]


def test_connected_components_match_brute_force(spark, make_corpus):
    exactly_at_threshold = ["a b c d e f g", "a b c d e f g h"]
    long_texts = [
        random_text(1, 60_000),
        random_text(1, 46_000),
        random_text(1, 30_000) + " " + random_text(2, 30_000),
    ]
    texts = [
        *make_near_duplicate_texts(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *exactly_at_threshold,
        *long_texts,
        "É b",
        "é b",
        "É  B\n",
    ]
    result_df = queries.near_duplicates(
        spark, make_corpus(documents=texts_as_rows(texts))
    )
    assert rows(result_df) == reference_components(
        [shingles(text, 5) for text in texts], 75
    )


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (40, 1)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, make_documents, percent, width
):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, width) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    with settings(
        spark, {MAX_BROADCAST_ROWS_SETTING: "0"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(jaccard_join, "TILE_SIZE", 4)
        pairs_df, membership_df = jaccard_join.find_similar_pairs(
            make_documents(texts), percent, width
        )
    assert rows(membership_df) == list(enumerate(canonical_ids))
    assert_rows(
        pairs_df,
        [
            pair
            for pair in links(shingle_sets, percent)
            if pair[0] in canonical_ids and pair[1] in canonical_ids
        ],
    )


def make_text_variants(n_edits: int) -> list[str]:
    """Generate variants of a 150-word text, each with `n_edits` words unique to that variant."""
    base_words, rng = words(1, 150), random.Random(2)
    return [
        " ".join(
            f"{word}{variant_id}" if position in edits else word
            for position, word in enumerate(base_words)
        )
        for variant_id, edits in enumerate(
            rng.sample(range(5, 150, 5), n_edits) for _ in range(2000)
        )
    ]


@pytest.fixture
def n_compared(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs passed to each exact verification call."""
    counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    return counts


def test_prunes_below_threshold_candidates_without_losing_matches(
    make_documents, n_compared
):
    variants = make_text_variants(n_edits=4)[:1000]
    expected = reference_components([shingles(text, 5) for text in variants], 75)
    assert (
        rows(jaccard_join.find_near_duplicate_components(make_documents(variants)))
        == expected
    )
    assert 900 < len({label for *_, label in expected}) < 1000
    assert sum(n_compared) < 10 * len(variants)


def test_deduplicates_large_cluster_to_one_row_with_few_comparisons(
    spark, make_corpus, n_compared
):
    variants = make_text_variants(n_edits=2)
    edge_case_rows = [
        *[{"doc_id": 5000, "text": "a repeated row"}] * 3,
        *({"doc_id": 5001, "text": text} for text in ("one id", "two texts")),
        {"doc_id": 5002, "text": "two texts"},
        *[{"doc_id": None, "text": variants[0]}] * 2,
        *({"doc_id": doc_id} for doc_id in (5003, 5004)),
    ]
    docs = read_table(
        spark,
        make_corpus(documents=texts_as_rows(variants) + edge_case_rows),
        "documents",
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (0,),
        (5000,),
        (5001,),
        (5003,),
        (5004,),
    ]
    assert sum(n_compared) < 5 * len(variants)
