"""Tests that a replay shuffles only the rows affected by its calls, not the whole table."""

import re

import pytest
from pyspark.sql.functions import col, lit

from tests.support import sort_rows, rows, settings
from tillflow.operators import sieve
from tillflow.replay.identities import FinalIdResolver
from tillflow.replay.ledger import MergeOnReadTable, TurnBitmap
from tillflow.replay.lines import build_final_lines

N_ROWS = 5000


@pytest.fixture
def collect_with_shuffles(spark, capsys):
    """Disable auto-broadcast joins and yield a function returning a DataFrame's sorted rows and shuffled row count."""

    def collect(df):
        result = sort_rows(map(tuple, df.collect()))
        df.explain("formatted")
        counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        return result, sum(map(float, counts))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield collect


def test_only_modified_lines_are_shuffled(spark, collect_with_shuffles):
    created_df = spark.range(N_ROWS).selectExpr(
        "id AS line_id", "0L AS turn", "1L AS order_id", "5 AS subtotal"
    )
    evaluated_df = spark.sql("""
        SELECT *, named_struct('content', named_struct('born', 0L)) AS line
        FROM VALUES (0L, 1L, 'deleted', NULL, NULL), (1L, 2L, 'updated', 2L, 7)
        AS calls(line_id, turn, outcome, order_id, amount)""")
    lines, n_shuffled = collect_with_shuffles(
        build_final_lines(created_df, evaluated_df)
    )
    assert lines == [
        (1, 0, 2, 7),
        *((line_id, 0, 1, 5) for line_id in range(2, N_ROWS)),
    ]
    assert 0 < n_shuffled < 50


def test_only_rows_referencing_remapped_or_deleted_ids_are_shuffled(
    spark, collect_with_shuffles
):
    lines_df = spark.range(N_ROWS).selectExpr(
        "id AS line_id", "id AS order_id", "id AS product_id"
    )
    final_ids_df = spark.sql(
        """
        SELECT * FROM VALUES
            ('shop_orders', 0L, 0L, NULL), ('shop_orders', 1L, 1L, NULL), ('shop_orders', 1L, -9L, 77L),
            ('products', 2L, 2L, NULL), ('products', 1L, 1L, 1L) AS ends(table_name, handle, tenure, final_id)"""
    )
    resolved, n_shuffled = collect_with_shuffles(
        FinalIdResolver(final_ids_df).put_into("order_detail", lines_df)
    )
    assert resolved == [
        (1, 77, 1),
        (2, 2, None),
        *((line_id,) * 3 for line_id in range(3, N_ROWS)),
    ]
    assert 0 < n_shuffled < 50


def test_reevaluated_calls_replace_existing_rows_without_shuffle(
    spark, collect_with_shuffles
):
    calls_df = spark.range(N_ROWS).selectExpr("id AS turn", "1 AS verdict")
    table = MergeOnReadTable(calls_df)
    for step in (7, 63):
        reevaluated_df = calls_df.where(col("turn") % step == 0).withColumn(
            "verdict", lit(step)
        )
        table = table.replacing(TurnBitmap.of(reevaluated_df), reevaluated_df)
    expected = [
        (turn, max(step for step in (1, 7, 63) if turn % step == 0))
        for turn in range(N_ROWS)
    ]
    assert collect_with_shuffles(table.rows()) == (expected, 0)


def test_saturated_key_filter_returns_exact_results(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BROADCAST_WORDS", 2)
    table_df = spark.range(300).selectExpr("INT(NULLIF(id, 0)) AS key")
    keys_df = table_df.where("key IS NULL OR key % 3 = 0").selectExpr(
        "BIGINT(key) AS key"
    )
    assert rows(sieve.filter_by_keys(table_df, keys_df)) == [
        (key,) for key in range(3, 300, 3)
    ]
    unmatched_df = sieve.transform_matching_rows(
        table_df, keys_df, lambda df: df.join(keys_df, "key", "left_anti")
    )
    assert rows(unmatched_df) == [(None,), *((key,) for key in range(300) if key % 3)]
