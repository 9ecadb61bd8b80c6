"""Tests that running aggregates, folds and row numbering give the same results with and without hot-key splitting."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, rows
from tillflow.operators.changes import assign_ids, update_rows
from tillflow.operators.folding import StateMachine, fold
from tillflow.operators.relational import with_global_row_number
from tillflow.operators.timeline import (
    BLOCK_COLUMN,
    Timeline,
    latest,
    previous_non_null,
    running_count,
    running_sum,
)


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    if request.param == "split":
        request.getfixturevalue("split_hot_keys")


@pytest.fixture
def events() -> list[tuple]:
    """Return skewed (key, time, colour, value) rows, where keys 1 and null each account for about a third."""
    choice = random.Random(3).choice
    return [
        (
            choice([1, None, choice(range(2, 60))]),
            time,
            choice(["a", "b", None]),
            choice([None, None, -2, 5]),
        )
        for time in range(600)
    ]


def make_timeline(spark, events) -> Timeline:
    shuffled = random.Random(4).sample(events, len(events))
    return Timeline.of(
        spark.createDataFrame(shuffled, "key int, time int, colour string, value int"),
        ["key"],
        ["time"],
    )


@pytest.mark.parametrize("within", [[], ["colour"]])
def test_running_aggregates_match_sequential_loop(spark, events, either_way, within):
    counts = Counter()
    sums = Counter()
    last_values = {}
    expected = []
    for key, time, colour, value in events:
        group = (key, colour if within else None)
        previous = last_values.get(group)
        last_values[group] = previous if value is None else value
        counts[group] += 1
        sums[group] += value or 0
        expected.append(
            (time, counts[group], sums[group], previous, last_values[group])
        )

    value = col("value")
    result = make_timeline(spark, events).running(
        within,
        n=running_count(),
        total=running_sum(value),
        before=previous_non_null(value),
        now=latest(value),
    )
    assert_rows(result.rows().select("time", "n", "total", "before", "now"), expected)


def test_hot_keys_are_split_into_small_blocks(spark, events, split_hot_keys):
    timeline = make_timeline(spark, events)
    assert rows(timeline.split.rows.select("key").distinct()) == [(None,), (1,)]
    assert (
        max(size for _, size in rows(timeline.split.rows.groupBy(BLOCK_COLUMN).count()))
        < len(events) / 10
    )


def test_fold_is_exact_when_state_depends_on_full_history(spark, events, either_way):
    class Checksum(StateMachine):
        reads, writes = ("time",), ("checksum",)

        def restore(self, state):
            [self.checksum] = state or [0]

        def save(self):
            return [self.checksum]

        def step(self, time):
            self.checksum = (31 * self.checksum + time) % 1_000_003
            return [(self.checksum,)] * (time % 3)

        def estimate(self, start_state, trial_start, trial_end, summary=()):
            return trial_end

    events = events[:45]
    checksums = Counter()
    expected = []
    for key, time, *_ in events:
        checksums[key] = (31 * checksums[key] + time) % 1_000_003
        expected += [(time, checksums[key])] * (time % 3)
    assert_rows(
        fold(make_timeline(spark, events), Checksum())
        .rows()
        .select("time", "checksum"),
        expected,
    )


def test_global_row_numbers_are_contiguous_across_partitions(spark, split_hot_keys):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    df = no_coalesce_session.createDataFrame(
        [(-value,) for value in range(500)], "value int"
    )
    assert rows(with_global_row_number(df, ["value"], "number", after=10)) == [
        (value, value + 510) for value in range(-499, 1)
    ]


@pytest.mark.parametrize(
    ("stored", "first_id"), [([], 1), ([(3,), (41,)], 42), ([(-7,)], -6)]
)
def test_new_ids_start_after_max_existing_id(spark, stored, first_id):
    new_rows_df = spark.createDataFrame([("b",), ("a",)], "name string")
    result = assign_ids(
        new_rows_df, spark.createDataFrame(stored, "id bigint"), ["name"]
    )
    assert rows(result) == [("a", first_id), ("b", first_id + 1)]


def test_update_can_set_null_and_preserves_other_rows_and_columns(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], "id int, name string, other string"
    )
    updates_df = spark.createDataFrame([(1, None), (9, "new")], "id int, name string")
    assert rows(update_rows(target_df, updates_df)) == [(1, None, "x"), (2, "b", "y")]
