"""Source mixing meets the per-source targets and produces balanced, representative shards."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import random_text
from tests.support import rows, settings
from tillflow.llm import mixing, queries
from tillflow.llm.mixing import allocate_capped_shares, mix_sources, split_quotas
from tillflow.llm.tables import MAX_BROADCAST_ROWS_SETTING, read_table


def test_excess_over_cap_is_redistributed():
    weights = np.array([1.0, 2, 3, 0])
    assert allocate_capped_shares(60, weights, np.array([99, 25, 6, 99])).tolist() == [
        29,
        25,
        6,
        0,
    ]
    assert allocate_capped_shares(60, weights, np.array([1, 2, 0, 99])).tolist() == [
        1,
        2,
        0,
        0,
    ]


@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_split_quotas_assigns_each_slot_once_and_is_consistent_across_tasks(
    quotas, n_shards, seed
):
    shards = dict(split_quotas(np.array(quotas), n_shards, range(n_shards), seed))
    for source, quota in enumerate(quotas):
        assert [
            slot for slots in shards.values() for slot in list(slots)[source]
        ] == list(range(quota))
    assert np.ptp([len(slots.values) for slots in shards.values()]) <= 1
    [(last_shard, recomputed_slots)] = split_quotas(
        np.array(quotas), n_shards, range(n_shards - 1, n_shards), seed
    )
    assert [row.tolist() for row in recomputed_slots] == [
        row.tolist() for row in shards[last_shard]
    ]


def test_shard_variance_matches_full_shuffle():
    first_source_counts = [
        slots.lengths()[0]
        for _, slots in split_quotas(np.array([30_000, 70_000]), 1000, range(1000), 0)
    ]
    assert np.var(first_source_counts) == pytest.approx(100 * 0.3 * 0.7, rel=0.15)


def test_edge_case_rows_get_their_source_targets(spark, make_corpus):
    documents = [
        {"source": "B", "text": "w " * 600_000},
        {"source": "a", "text": None},
        {"source": "a", "text": " \n"},
        *[{"doc_id": 7, "source": "é", "text": "one word two"}] * 2,
        {"doc_id": None, "source": None, "text": "a b c"},
    ]
    result = queries.source_mix(spark, make_corpus(documents=documents))
    assert rows(result, "doc_id", "size", "source_size", "target", "taken") == [
        (None, 3, 3, 9.0, 9),
        (0, 600_000, 600_000, 599_986.0, 600_000),
        (1, 0, 0, 0.0, 0),
        (2, 0, 0, 0.0, 0),
        (7, 4, 4, 12.0, 12),
    ]


def test_mix_meets_targets_regardless_of_partitioning(spark, make_corpus, monkeypatch):
    rng = random.Random(4)
    sources = ["hot"] * 8 + ["rare", "unwanted"]
    documents = [
        {"source": rng.choice(sources), "text": random_text(seed, 1 + seed % 20)}
        for seed in range(3000)
    ]
    docs = read_table(spark, make_corpus(documents=documents), "documents")
    mix_config = {"weights": {"hot": 3, "rare": 1, "absent": 5}, "shard_words": 8000}
    mix = mix_sources(docs, **mix_config)
    mixed_rows = (
        mix.apply(docs).select("*", spark_partition_id().alias("partition")).collect()
    )

    by_source = defaultdict(list)
    for row in mix.report().collect():
        by_source[row.source].append(row)
    for source, share, copies in [
        ("hot", 0.75, {0, 1}),
        ("rare", 0.25, {2, 3}),
        ("unwanted", 0, {0}),
    ]:
        assert sum(row.taken for row in by_source[source]) == pytest.approx(
            share * 31_500, abs=10
        )
        assert {row.copies for row in by_source[source]} == copies
    reported_copies = Counter(
        {
            row.doc_id: row.copies
            for source_rows in by_source.values()
            for row in source_rows
        }
    )
    assert Counter(row.doc_id for row in mixed_rows) == reported_copies

    for shard in range(4):
        sizes = [
            (row.source, len(row.text.split()))
            for row in mixed_rows
            if row.partition == shard
        ]
        assert sum(size for _, size in sizes) == pytest.approx(31_500 / 4, rel=0.06)
        assert sum(size for source, size in sizes if source == "rare") == pytest.approx(
            31_500 / 16, rel=0.35
        )

    monkeypatch.setattr(mixing, "shuffle_partitions", lambda _: 97)
    with settings(spark, {MAX_BROADCAST_ROWS_SETTING: "0"}):
        remixed_df = mix_sources(docs.repartition(3), **mix_config).apply(docs)
        assert remixed_df.columns == docs.columns
        assert [row.doc_id for row in remixed_df.collect()] == [
            row.doc_id for row in mixed_rows
        ]
