"""Import and export jobs: dumps in the operational database's schema, and bulk inserts."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillflow.functions.amounts import to_money
from tillflow.functions.clock import timestamp_lit
from tillflow.model.database import DATABASE_TABLES, SPLIT_TABLES
from tillflow.model.policy import EXPORT_TIME
from tillflow.model.schema import (
    CATEGORY_SCHEMAS,
    LOG_SCHEMAS,
    TABLE_SCHEMAS,
    primary_key,
)
from tillflow.operators.changes import align_to_schema, assign_ids, with_defaults
from tillflow.operators.pricing import TOTALS_SCHEMA
from tillflow.operators.relational import union_all
from tillflow.operators.reshaping import control_totals, from_database, to_database
from tillflow.plans.pricing import with_stored_totals
from tillflow.sources import exchange, jdbc
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import Shop, empty_shop, open_shop
from tillflow.sources.snapshots import (
    Append,
    SchemaProjection,
    Upsert,
    run_concurrently,
    serialize_schema,
)


def _count_rows_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    n_rows = count("*").alias("n_rows")
    return union_all(
        df.agg(lit(name).alias("table_name"), n_rows) for name, df in tables.items()
    )


def build_dump_tables(
    shop: Shop, orders_with_totals: DataFrame
) -> dict[str, DataFrame]:
    """Return the shop and category tables to dump, with `total_amount` on the orders."""
    return {name: shop[name] for name in TABLE_SCHEMAS | CATEGORY_SCHEMAS} | {
        "shop_orders": orders_with_totals
    }


def write_dump(
    tables: Mapping[str, DataFrame], dump_dir: str, file_format: str = "csv"
) -> dict[str, DataFrame]:
    """Write the output of `build_dump_tables`, one directory per database table, and return the tables as read back."""
    spark = tables["shop_orders"].sparkSession

    def dump_table(name: str) -> DataFrame:
        df = to_database(DATABASE_TABLES[name], tables[DATABASE_TABLES[name].home])
        exchange.write_files(df, f"{dump_dir}/{name}", file_format)
        return exchange.read_files(
            spark, f"{dump_dir}/{name}", serialize_schema(df), file_format
        )

    written_tables = run_concurrently(
        spark, (partial(dump_table, name) for name in DATABASE_TABLES)
    )
    return dict(zip(DATABASE_TABLES, written_tables, strict=True))


def dump_database(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the shop as CSV or JSON files that can be loaded into the operational database's normalised tables.

    Orders use their stored total, falling back to the computed one. The dump's path is recorded as `dump_dir` in the
    snapshot's notes. Returns the number of rows written per table.
    """
    shop = open_shop(spark, input_dir)
    draft = shop.draft(output_dir)
    dump_dir = draft.notes["dump_dir"] = draft.path("dump")
    written_tables = write_dump(
        build_dump_tables(shop, with_stored_totals(shop)), dump_dir, file_format
    )
    draft.commit()
    return _count_rows_by_table(written_tables)


def restore_database(
    spark: SparkSession, input_dir: str, output_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Restore the shop from the operational database's sixteen tables, given a dump directory or a `jdbc:` URL.

    Order totals are kept as stored, never recomputed: they are written to the `shop_orders` files and exposed as the
    `order_totals` table. Corrupt records are quarantined. Returns control totals for every written column.
    """
    shop = empty_shop(spark)
    schema_templates = build_dump_tables(
        shop, shop["shop_orders"].withColumn("total_amount", to_money(lit(None)))
    )

    def read_source_table(name: str) -> tuple[DataFrame, exchange.FileLoad | None]:
        template = to_database(
            DATABASE_TABLES[name], schema_templates[DATABASE_TABLES[name].home]
        )
        if input_dir.startswith("jdbc:"):
            cast_columns = [
                col(column).cast(data_type) for column, data_type in template.dtypes
            ]
            return jdbc.read_table(spark, input_dir, name).select(*cast_columns), None
        records = exchange.read_files(
            spark, f"{input_dir}/{name}", serialize_schema(template), file_format
        )
        load = exchange.FileLoad(records)
        # Materialize only split tables: reassembly may read a part several times or skip it. Others are written directly.
        return (
            materialize(load.sound)
            if DATABASE_TABLES[name].home in SPLIT_TABLES
            else load.sound
        ), load

    def get_corrupt_records(name: str, load: exchange.FileLoad) -> DataFrame:
        return load.damaged().select(
            lit(name).alias("table_name"), exchange.CORRUPT_RECORD_COLUMN
        )

    source_tables, loads = zip(
        *run_concurrently(
            spark, (partial(read_source_table, name) for name in DATABASE_TABLES)
        ),
        strict=True,
    )
    tables = from_database(dict(zip(DATABASE_TABLES, source_tables, strict=True)))
    draft = shop.draft(output_dir)
    write_tasks = (
        partial(draft.write, name, align_to_schema(schema_templates[name], df))
        for name, df in tables.items()
    )
    written_tables = run_concurrently(spark, write_tasks)
    quarantine_tasks = (
        partial(get_corrupt_records, name, load)
        for name, load in zip(DATABASE_TABLES, loads, strict=True)
    )
    draft.commit(
        shop_orders=SchemaProjection("shop_orders", TABLE_SCHEMAS["shop_orders"]),
        order_totals=SchemaProjection("shop_orders", TOTALS_SCHEMA),
        quarantine=(
            None
            if loads[0] is None
            else union_all(run_concurrently(spark, quarantine_tasks))
        ),
    )
    return union_all(map(control_totals, tables, written_tables))


def attach_logs(
    spark: SparkSession, input_dir: str, output_dir: str, logs_dir: str
) -> DataFrame:
    """Attach newer logs from `logs_dir` to a shop and return their row counts. Applied entries stay marked as applied."""
    shop = open_shop(spark, input_dir)
    folder = Folder(spark, logs_dir)
    source_tables = open_shop(spark, logs_dir).tables
    logs = {
        log: source_tables[log] for log in LOG_SCHEMAS if folder.has(f"{log}.parquet")
    }
    if not logs:
        raise ValueError(f"{logs_dir} holds no log")
    snapshot = replace(shop, tables={**shop.tables, **logs}).publish(output_dir)
    return _count_rows_by_table({log: snapshot[log] for log in logs})


def append_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table: str,
    rows_dir: str,
    clock: datetime = EXPORT_TIME,
) -> DataFrame:
    """Append Parquet rows to a table without validating their values, and return the inserted rows.

    Missing columns get their defaults. If the id column is missing, ids continue from the table's maximum. Derived
    tables are dropped, except for the stored totals of orders with no new lines.
    """
    shop = open_shop(spark, input_dir)
    new_rows = spark.read.parquet(rows_dir)
    if unknown_columns := set(new_rows.columns) - set(shop[table].columns):
        raise ValueError(f"{table} has no columns {sorted(unknown_columns)}")
    if primary_key(table) not in new_rows.columns:
        new_rows = assign_ids(new_rows, shop[table], new_rows.columns)
    inserted_rows = with_defaults(table, new_rows, timestamp_lit(clock)).to(
        shop[table].schema
    )
    changes = shop.without_derived_tables() | {table: Append(inserted_rows)}
    if "order_totals" in shop and table == "order_detail":
        changes["order_totals"] = Upsert(
            shop["order_totals"].limit(0), inserted_rows.select("order_id").distinct()
        )
    shop.publish(output_dir, **changes)
    return inserted_rows


def copy_snapshot(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write a full, self-contained copy of every table in a snapshot as plain Parquet."""
    shop = open_shop(spark, input_dir)
    snapshot = shop.publish(output_dir, **{name: shop[name] for name in shop.tables})
    return _count_rows_by_table({name: snapshot[name] for name in snapshot.tables})
