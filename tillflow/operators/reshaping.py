"""Conversions between the operational database's normalised tables and the exported tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillflow.functions.amounts import to_money, sum_or_zero
from tillflow.functions.checks import holds
from tillflow.functions.clock import to_micros
from tillflow.model.database import DATABASE_TABLES, DatabaseTable
from tillflow.operators.changes import assign_ids
from tillflow.operators.relational import union_all
from tillflow.sources.scratch import materialize


def to_database(table: DatabaseTable, exported: DataFrame) -> DataFrame:
    """Extract a database table's rows from the exported table that contains them."""
    if table.record:
        exported = exported.dropna(subset=table.record).select(
            exported.columns[0], f"{table.record}.*"
        )
    if table.kind:
        exported = exported.where(col("kind") == table.kind)
    return exported.drop(*table.without).withColumnsRenamed(table.names)


def from_database(db_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the exported tables and the category list. Orders keep their stored totals as a column."""
    exported: dict[str, DataFrame] = {}
    for name, table in DATABASE_TABLES.items():
        df = db_tables[name].withColumnsRenamed(
            {db_col: export_col for export_col, db_col in table.names.items()}
        )
        if table.record:
            id_col, *fields = df.columns
            df = exported[table.home].join(
                df.select(id_col, struct(*fields).alias(table.record)), id_col, "left"
            )
        if table.kind:
            df = df.withColumn("kind", lit(table.kind))
            df = union_all([exported[table.home], df]) if table.home in exported else df
        exported[table.home] = df
    return exported | {
        "customer_products": _with_one_kind_per_id(exported["customer_products"])
    }


def _with_one_kind_per_id(entries: DataFrame) -> DataFrame:
    """Reassign entry IDs that collide across kinds. Only the kind that sorts first keeps its ID.

    Collisions occur because reviews, wishlist entries and cart lines have independent ID sequences.
    """
    kinds = entries.groupBy("entry_id").agg(
        F.min("kind").alias("first_kind"), F.max("kind").alias("last_kind")
    )
    collisions = materialize(kinds.where(col("first_kind") != col("last_kind")))
    joined = entries.join(collisions, "entry_id", "left")
    needs_new_id = holds(col("kind") != col("first_kind"))
    renumbered = assign_ids(joined.where(needs_new_id), entries, ["entry_id", "kind"])
    return joined.where(~needs_new_id).unionByName(renumbered).select(entries.columns)


def control_totals(table: str, rows: DataFrame) -> DataFrame:
    """Compute the row count, non-null count and exact sum for each column or struct field."""
    fields = [
        (field, col(column.name) if field is column else col(column.name)[field.name])
        for column in rows.schema
        for field in (
            column.dataType if isinstance(column.dataType, StructType) else [column]
        )
    ]
    totals = (
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            count(value).alias("n_values"),
            sum_or_zero(to_money(_as_number(value, field.dataType))).alias(
                "control_sum"
            ),
        )
        for field, value in fields
    )
    return rows.agg(array(*totals).alias("totals")).select(
        lit(table).alias("table_name"), inline("totals")
    )


def _as_number(value: Column, data_type: DataType) -> Column:
    """Convert strings to their length in code points, dates to epoch days and timestamps to epoch microseconds."""
    match data_type:
        case StringType():
            return length(value)
        case DateType():
            return unix_date(value)
        case TimestampNTZType():
            return to_micros(value)
    return value
