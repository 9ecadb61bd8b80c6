"""Helpers for reading the text tables and joining per-document results back to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tillflow.operators.sizing import ensure_min_parallelism
from tillflow.session import apply_defaults
from tillflow.sources.scratch import materialize

# Result rows have only a few numeric columns, so a broadcast at this limit takes tens of megabytes.
MAX_BROADCAST_ROWS_SETTING = "spark.tillflow.maxBroadcastRows"
MAX_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `documents (doc_id, text, lang, source)`, `pages (page_id, url, html)` or `benchmark (item_id, text)`."""
    return ensure_min_parallelism(
        apply_defaults(spark).read.parquet(f"{input_dir}/{name}.parquet")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and, if within the row limit, broadcast them so joins avoid shuffling the texts."""
    materialized_df = materialize(df)
    max_rows = int(
        materialized_df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS)
        )
    )
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `excluded_df`, using a null-safe anti join."""
    ids_df = broadcast_if_small(excluded_df.select("doc_id").distinct())
    return docs_df.join(
        ids_df, docs_df["doc_id"].eqNullSafe(ids_df["doc_id"]), "left_anti"
    )


def join_by_document(docs_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Add summary columns with a null-safe left join on `doc_id`. Expects at most one summary per id."""
    renamed_df = summaries_df.withColumnRenamed("doc_id", "_doc_id")
    return docs_df.join(
        renamed_df, col("doc_id").eqNullSafe(col("_doc_id")), "left"
    ).drop("_doc_id")
