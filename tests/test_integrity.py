"""Tests that loads, cascading deletes and key updates write tables consistent with their reported results."""

import json

import pytest

from tests.support import rows
from tillflow.model.schema import TABLE_SCHEMAS, primary_key
from tillflow.operators import integrity
from tillflow.operators.relational import union_all
from tillflow.plans.integrity import cascade_delete, cascade_rekey, load_shop_database
from tillflow.sources.shop import open_shop


def row_ids(shop) -> list[tuple]:
    return rows(
        union_all(
            shop[table].select(*integrity.get_row_identifier(table))
            for table in TABLE_SCHEMAS
        )
    )


def test_every_row_is_either_loaded_or_quarantined(spark, crowded, out):
    load_shop_database(spark, crowded, out)
    snapshot = open_shop(spark, out)
    quarantined_rows = rows(snapshot["quarantine"])
    assert sorted(row_ids(snapshot) + [row[:2] for row in quarantined_rows]) == row_ids(
        open_shop(spark, crowded)
    )
    assert all(
        violations and json.loads(record)[primary_key(table)] == row_id
        for table, row_id, violations, record in quarantined_rows
    )
    assert integrity.find_row_rule_violations(snapshot).isEmpty()
    assert all(
        snapshot[table].where(integrity.needs_enum_normalization(table)).isEmpty()
        for table in TABLE_SCHEMAS
    )


def test_cascade_delete_removes_reported_rows_without_creating_orphans(
    spark, sample, out
):
    deleted_ids = rows(
        cascade_delete(spark, sample, out).where("effect = 'deleted'"),
        "table_name",
        "row_id",
    )
    before = open_shop(spark, sample)
    after = open_shop(spark, out)
    assert sorted(row_ids(after) + deleted_ids) == row_ids(before)
    assert set(rows(integrity.orphans(after))) <= set(rows(integrity.orphans(before)))


def test_cascade_rekey_preserves_row_count_and_key_uniqueness(spark, sample, out):
    cascade_rekey(spark, sample, out)
    before = open_shop(spark, sample)
    after = open_shop(spark, out)
    assert len(set(row_ids(after))) == len(row_ids(after)) == len(row_ids(before))
    assert integrity.orphans(after).count() == integrity.orphans(before).count()
    assert {reason for [reason] in rows(after["refused"], "reason")} >= {
        "blocked",
        "unknown_id",
    }


@pytest.mark.parametrize(
    ("job", "call", "stock"),
    [
        (cascade_delete, {"op": "delete_category", "category_id": 1}, []),
        (
            cascade_rekey,
            {"op": "rekey_product", "product_id": 1, "new_product_id": 5},
            [(5,)],
        ),
    ],
)
def test_product_changes_cascade_to_stock_and_nullify_order_line_foreign_key(
    spark, make_shop, out, job, call, stock
):
    job(
        spark,
        make_shop(
            products=[{}], product_storage=[{}], order_detail=[{}], db_calls=[call]
        ),
        out,
    )
    snapshot = open_shop(spark, out)
    assert (
        rows(snapshot["products"], "product_id")
        == rows(snapshot["product_storage"], "product_id")
        == stock
    )
    assert rows(snapshot["order_detail"], "line_id", "product_id") == [(1, None)]


@pytest.mark.parametrize(
    ("job", "effects"),
    [
        (
            cascade_delete,
            [
                (table, "deleted")
                for table in ("discounts", "product_storage", "warehouses")
            ],
        ),
        (
            cascade_rekey,
            [
                (table, "rekeyed")
                for table in ("discounts", "product_storage", "warehouses")
            ],
        ),
    ],
)
def test_cascades_read_warehouse_and_category_requests_from_file(
    spark, make_shop, tmp_path, out, job, effects
):
    requests = [("warehouses", 1, 8), ("categories", 2, 9)]
    spark.createDataFrame(
        requests, "table_name string, row_id long, new_id long"
    ).write.parquet(f"{tmp_path}/asked")
    input_dir = make_shop(
        warehouses=[{}],
        products=[{}],
        product_storage=[{}],
        discounts=[{"category_id": 2}],
    )
    assert (
        rows(job(spark, input_dir, out, f"{tmp_path}/asked"), "table_name", "effect")
        == effects
    )
    assert (
        open_shop(spark, out).tables["bills"]
        == open_shop(spark, input_dir).tables["bills"]
    )
