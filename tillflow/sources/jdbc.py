"""Read tables directly from the operational database. Its JDBC driver must be on Spark's classpath."""

from pyspark.sql import DataFrame, SparkSession

# Concurrent connections per table read. More would only add load to the shop's production database.
MAX_CONNECTIONS = 16


def read_table(
    spark: SparkSession, url: str, table: str, connections: int = MAX_CONNECTIONS
) -> DataFrame:
    """Read a full table, range-partitioned on `id`."""
    min_id, max_id = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {table}) ids"
    ).first()
    if min_id is None:
        return spark.read.jdbc(url, table)
    return spark.read.jdbc(url, table, "id", min_id, max_id + 1, connections)
