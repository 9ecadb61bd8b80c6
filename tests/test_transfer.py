"""Tests for dump and restore in the operational database's schema, and for bulk inserts with defaults."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, when

from tests.shops import at
from tests.support import rows, stored_tables
from tillflow.model.database import DATABASE_TABLES
from tillflow.model.schema import TABLE_SCHEMAS
from tillflow.operators.reshaping import to_database
from tillflow.plans.fulfilment import complete_payments
from tillflow.plans.pricing import with_stored_totals
from tillflow.plans.transfer import (
    append_rows,
    copy_snapshot,
    dump_database,
    build_dump_tables,
    restore_database,
)
from tillflow.sources import exchange, jdbc
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import open_shop


def assert_same_tables(spark, restored_dir: str, original_dir: str) -> None:
    """Assert that all tables match, except for values the database has no column for, such as a cart line's rating."""
    kinds_by_column = {
        "rating": ["review"],
        "content": ["review"],
        "quantity": ["cart"],
        "entry_date": ["review", "cart"],
    }
    masked = {
        name: when(col("kind").isin(kinds), col(name))
        for name, kinds in kinds_by_column.items()
    }
    for table in [*TABLE_SCHEMAS, "categories"]:
        expected = open_shop(spark, original_dir)[table].withColumns(
            masked if table == "customer_products" else {}
        )
        assert rows(open_shop(spark, restored_dir)[table]) == rows(expected)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_dump_and_restore_round_trip(spark, crowded, tmp_path, out, file_format):
    dump_database(spark, crowded, str(tmp_path / "dumped"), file_format)
    restore_database(
        spark,
        open_shop(spark, str(tmp_path / "dumped")).notes["dump_dir"],
        out,
        file_format,
    )
    assert_same_tables(spark, out, crowded)
    assert open_shop(spark, out)["quarantine"].isEmpty()


def test_restore_preserves_stored_totals_and_resolves_entry_id_collisions(
    spark, make_shop, tmp_path, out
):
    def dump_and_read_orders(shop: str, name: str) -> tuple[Path, list[str]]:
        dump_database(spark, shop, str(tmp_path / name))
        dump = Path(
            open_shop(spark, str(tmp_path / name))
            .notes["dump_dir"]
            .removeprefix("file:")
        )
        return dump, sorted(
            {
                line
                for file in dump.glob("orders/*.csv")
                for line in file.read_text().splitlines()
            }
        )

    shop = make_shop(
        shop_orders=[{}],
        order_detail=[{"subtotal": Decimal("2.50")}],
        customer_products=[{}],
    )
    dump, lines = dump_and_read_orders(shop, "first")
    header = "id,date,customer_id,status,employee_id,discount_order_id,total_amount"
    assert lines == ["1,2024-06-01 00:00:00.000000,1,processing,,,2.50", header]

    order_without_lines = "2,1970-01-01 00:00:00.000007,1,received,,,900.00"
    (dump / "orders" / "more.csv").write_text(f"{header}\n{order_without_lines}\n")
    (dump / "wish_list" / "more.csv").write_text("id,customer_id,product_id\n1,5,6\n")
    control_totals = {
        row[:2]: row[2:] for row in rows(restore_database(spark, str(dump), out))
    }
    assert control_totals["shop_orders", "total_amount"] == (2, 2, Decimal("902.50"))
    assert control_totals["shop_orders", "order_date"] == (2, 2, 1_717_200_000_000_007)
    assert control_totals["shop_orders", "status"] == (2, 2, 18)
    assert (
        control_totals["shop_orders", "employee_id"],
        control_totals["accounts", "dob"],
    ) == ((2, 0, 0), (0, 0, 0))
    assert rows(open_shop(spark, out)["customer_products"], "entry_id", "kind") == [
        (1, "cart"),
        (2, "wish"),
    ]
    assert dump_and_read_orders(out, "second")[1] == [
        lines[0],
        order_without_lines,
        header,
    ]


def test_restore_materializes_only_merged_tables(spark, make_shop, tmp_path, out):
    shop = make_shop(
        accounts=[{}],
        shop_orders=[{}] * 20,
        order_detail=[{}] * 50,
        customer_products=[{}],
    )
    dump_database(spark, shop, str(tmp_path / "dumped"))
    with stored_tables("tillflow.plans.transfer") as materialized, stored_tables(
        "tillflow.sources.exchange"
    ) as reread:
        restore_database(
            spark, open_shop(spark, str(tmp_path / "dumped")).notes["dump_dir"], out
        )
    assert sum(df.count() for df in materialized) == 3
    assert not reread
    assert_same_tables(spark, out, shop)


def test_restore_quarantines_corrupt_records_and_keeps_null_and_duplicate_ids(
    spark, tmp_path, out
):
    # The corrupt records are synthetic. Most tables have no data file, and there are no users.
    files = {
        "product_storage": "id,product_id,storage_id,inventory\n1,2,3,4\n1,2,3,4\n,,3,\n2,2,3,many\n3,2\n4,2,3,4,5\n",
        "categories": 'id,name\n1,""\n2,\n',
        "customers": "id,address,dob,loyalty_points\n1,Road,never,0\n",
        "wish_list": "id,customer_id,product_id\n1,5,6\nx,5,6\nx,5,6\n",
    }
    for name in DATABASE_TABLES:
        (tmp_path / "dump" / name).mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "dump" / name / "rows.csv").write_text(text)
    control_totals = {
        row[:2]: row[2:]
        for row in rows(restore_database(spark, str(tmp_path / "dump"), out))
    }
    restored = open_shop(spark, out)
    assert rows(restored["product_storage"]) == [
        (None, None, 3, None),
        (1, 2, 3, 4),
        (1, 2, 3, 4),
    ]
    assert rows(restored["categories"]) == [(1, ""), (2, None)]
    assert (
        control_totals["product_storage", "inventory"],
        control_totals["bills", "bill_id"],
    ) == ((3, 2, 8), (0, 0, 0))
    assert rows(restored["quarantine"]) == [
        ("customers", "1,Road,never,0"),
        ("product_storage", "2,2,3,many"),
        ("product_storage", "3,2"),
        ("product_storage", "4,2,3,4,5"),
        *[("wish_list", "x,5,6")] * 2,
    ]


def test_json_lines_load_separates_corrupt_records(spark, tmp_path):
    # The corrupt records are synthetic.
    (tmp_path / "rows.json").write_text('{"id":1}\n{}\n{"id":"x"}\n{"id"\n')
    load = exchange.FileLoad(
        exchange.read_files(spark, str(tmp_path), "id bigint", "json")
    )
    assert rows(materialize(load.sound)) == [(None,), (1,)]
    assert rows(load.damaged(), exchange.CORRUPT_RECORD_COLUMN) == [
        ('{"id"',),
        ('{"id":"x"}',),
    ]


def test_jdbc_restore_resolves_columns_by_name(spark, crowded, out, monkeypatch):
    def fake_read_table(_spark, _url, name: str):
        source_df = to_database(
            DATABASE_TABLES[name], tables[DATABASE_TABLES[name].home]
        )
        return source_df.select(
            *reversed(source_df.columns[1:]), source_df["id"].cast("int")
        )

    shop = open_shop(spark, crowded)
    tables = build_dump_tables(shop, with_stored_totals(shop))
    monkeypatch.setattr(jdbc, "read_table", fake_read_table)
    restore_database(spark, "jdbc:made-up", out)
    assert_same_tables(spark, out, crowded)


def test_jdbc_read_is_partitioned_by_id_range():
    spark = Mock()
    spark.read.jdbc.return_value.first.return_value = (3, 90)
    jdbc.read_table(spark, "jdbc:made-up", "orders", connections=4)
    spark.read.jdbc.assert_called_with("jdbc:made-up", "orders", "id", 3, 91, 4)


def test_append_applies_defaults_to_omitted_columns_and_keeps_explicit_nulls(
    spark, make_shop, tmp_path, out
):
    def insert(table: str, values: list[tuple], schema: str) -> list[tuple]:
        spark.createDataFrame(values, schema).write.parquet(str(tmp_path / table))
        append_rows(spark, shop, out, table, str(tmp_path / table), at(5))
        return rows(open_shop(spark, out)[table])

    shop = make_shop(customer_products=[{"entry_id": 7}])
    assert insert("customer_products", [("wish",), ("cart",)], "kind string")[1:] == [
        (8, "cart", None, None, None, None, 1, at(5)),
        (9, "wish", None, None, None, None, None, None),
    ]
    assert insert("bills", [(4, None)], "bill_id int, payment_method string") == [
        (4, None, None, at(5), None, None, None, None)
    ]
    assert insert("deliveries", [(2,)], "price_delivery int") == [
        (1, None, None, "GHTK", None, None, Decimal("2.00"), None)
    ]
    with pytest.raises(ValueError, match="colour"):
        insert("products", [("red",)], "colour string")


def test_copy_snapshot_writes_plain_parquet_with_changes_applied(
    spark, make_shop, tmp_path, out
):
    shop = make_shop(
        bills=[{}, {"order_id": 2}],
        db_calls=[{"op": "complete_payment", "order_id": 1}],
    )
    complete_payments(spark, shop, str(tmp_path / "paid"))
    copy_snapshot(spark, str(tmp_path / "paid"), out)
    assert rows(spark.read.parquet(f"{out}/v*/bills.parquet"), "bill_id", "status") == [
        (1, "paid"),
        (2, None),
    ]
