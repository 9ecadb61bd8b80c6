"""Tests for atomic snapshot commits and for intermediate tables in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import rows
from tillflow.plans.pricing import discount_usage_counters
from tillflow.sources import snapshots
from tillflow.sources.scratch import checkpoint_dir, materialize, working_tables
from tillflow.sources.snapshots import Append, CreateEmpty, Snapshot, Upsert


def test_failed_publish_leaves_latest_snapshot_unchanged(spark, out):
    initial = Snapshot(spark).publish(out, left=spark.range(1), right=spark.range(1))
    with pytest.raises(PySparkException, match="executor lost"):
        initial.publish(
            out,
            left=spark.range(2),
            right=spark.range(2).select(raise_error("executor lost").cast("int")),
        )
    assert Snapshot.latest(spark, out) == initial

    initial.publish(out, left=spark.range(3))
    latest = Snapshot.latest(spark, out)
    assert (
        latest["left"].count(),
        latest["right"].count(),
        initial["left"].count(),
    ) == (3, 1, 1)


def test_appends_and_upserts_write_only_deltas_until_compaction(
    spark, out, monkeypatch
):
    def make_df(*records: tuple):
        return spark.createDataFrame(records, "key int, value string")

    def make_upsert(*records: tuple) -> Upsert:
        return Upsert(make_df(*records).dropna(), make_df(*records).select("key"))

    monkeypatch.setattr(snapshots, "MAX_UPSERTS", 2)
    steps = [
        (CreateEmpty("key int, value string"), [], 0),
        (make_upsert((1, "a")), [(1, "a")], 0),
        (Append(make_df((2, "b"))), [(1, "a"), (2, "b")], 0),
        (make_upsert((1, "c"), (3, "d")), [(1, "c"), (2, "b"), (3, "d")], 1),
        (make_upsert((3, None)), [(1, "c"), (2, "b")], 2),
        (make_upsert((2, "e")), [(1, "c"), (2, "e")], 0),
        (make_upsert((1, None)), [(2, "e")], 1),
        (Append(make_df((1, "f"))), [(1, "f"), (2, "e")], 0),
    ]
    snapshot = Snapshot(spark)
    for change, expected, n_upserts in steps:
        snapshot = snapshot.publish(out, table=change)
        assert rows(Snapshot.latest(spark, out)["table"]) == expected
        assert len(snapshot.tables["table"].get("upserts", [])) == n_upserts


def test_job_rejects_output_path_equal_to_input_path(spark, make_shop):
    shop = make_shop()
    with pytest.raises(ValueError, match="must differ"):
        discount_usage_counters(spark, shop, f"{shop}/")


def test_job_preserves_unrelated_files_in_output_dir(spark, make_shop, out):
    Path(out).mkdir()
    (Path(out) / "notes.txt").write_text("keep")
    discount_usage_counters(spark, make_shop(), out)
    assert (Path(out) / "notes.txt").read_text() == "keep"


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(cluster_session)


def test_repeated_appends_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(snapshots, "MERGED_APPENDS", 3)
    snapshot, part_counts = Snapshot(spark), []
    for i in range(11):
        snapshot = snapshot.publish(
            out, table=Append(spark.range(i, i + 1, numPartitions=1))
        )
        part_counts.append(len(snapshot.tables["table"]["paths"]))
    assert part_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert rows(snapshot["table"]) == [(i,) for i in range(11)]


def test_working_tables_are_deleted_on_exit_and_results_are_retained(spark):
    with working_tables(spark) as retain:
        intermediate_df = materialize(spark.range(3))
        result = retain(intermediate_df)
    assert not any(
        Path(path.removeprefix("file://")).exists()
        for path in intermediate_df.inputFiles()
    )
    assert result.count() == 3
