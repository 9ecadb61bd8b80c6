"""Selective ID lookups on a large table, sorted so that Parquet min/max statistics let the scan skip most files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tillflow.operators.relational import join_aggregate

# Maximum number of ID range predicates pushed down to the scan. Affects performance only, never the result.
MAX_RANGES = 32


def sort_by_key(df: DataFrame) -> DataFrame:
    """Sort by the first column (the ID), then by the second so that a hot key can span multiple partitions."""
    return df.orderBy(*df.columns[:2])


def lookup_by_ids(sorted_df: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Filter a table stored in `sort_by_key` order to the IDs in the column of the same name in `requested_ids`."""
    id_column = sorted_df.columns[0]
    ids = requested_ids.select(id_column).dropna()
    min_id, max_id = ids.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return sorted_df.limit(0)
    bucket = floor(
        (col(id_column) - float(min_id)) / ((max_id - min_id) // MAX_RANGES + 1)
    )
    ranges = sorted(
        row[1:]
        for row in ids.groupBy(bucket).agg(F.min(id_column), F.max(id_column)).collect()
    )
    return join_aggregate(
        sorted_df.where(_in_ranges(col(id_column), ranges)),
        ids.distinct(),
        id_column,
        "left_semi",
    )


def _in_ranges(value: Column, ranges: list[tuple[int, int]]) -> Column:
    if len(ranges) == 1:
        return value.between(*ranges[0])
    return _in_ranges(value, ranges[: len(ranges) // 2]) | _in_ranges(
        value, ranges[len(ranges) // 2 :]
    )
