"""Expiring JSON documents, stored as `(cache_key, value, expires_at)` rows for loading into a key-value cache."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, to_json

from tillflow.functions.clock import timestamp_lit
from tillflow.sources.snapshots import upsert_by_keys

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def cache_key(prefix: str, identifier: Column) -> Column:
    """Return the key `prefix:identifier`, or null if the identifier is null."""
    return concat(lit(f"{prefix}:"), identifier.cast("string"))


def to_documents(
    df: DataFrame,
    key: Column,
    value: Column,
    expires_at: Column,
    *extra_columns: Column | str,
) -> DataFrame:
    """Build one document per row, serializing the struct `value` to JSON and appending `extra_columns`."""
    json_text = to_json(value, JSON_OPTIONS)
    return df.select(
        key.alias("cache_key"),
        json_text.alias("value"),
        expires_at.alias("expires_at"),
        *extra_columns,
    )


def filter_unexpired(documents: DataFrame, as_of: datetime) -> DataFrame:
    """Return the unexpired documents. A document that expires exactly at `as_of` counts as expired."""
    return documents.where(col("expires_at") > timestamp_lit(as_of))


def read_documents(documents: DataFrame, schema: str, as_of: datetime) -> DataFrame:
    """Return the unexpired documents with `value` parsed using `schema`. A malformed value fails the query."""
    parsed_value = from_json("value", schema, JSON_OPTIONS | {"mode": "FAILFAST"})
    return filter_unexpired(documents, as_of).withColumn("value", parsed_value)


def upsert_documents(
    existing_documents: DataFrame, new_documents: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert documents by `cache_key` and drop the existing ones that have expired."""
    return upsert_by_keys(
        filter_unexpired(existing_documents, as_of),
        new_documents.select("cache_key"),
        new_documents,
    )
