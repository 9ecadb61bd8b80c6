"""Helpers for choosing partition counts based on data size."""

from pyspark.sql import DataFrame, SparkSession

# Up to this many rows, a single task outperforms several.
MIN_BLOCK_ROWS_SETTING = "spark.tillflow.minBlockRows"
MIN_BLOCK_ROWS = 50_000

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20

# Target input file size for a task that buffers its rows. They are many times larger in memory than on disk.
TASK_INPUT_BYTES_SETTING = "spark.tillflow.taskInputBytes"
TASK_INPUT_BYTES = 8 * 2**20

# The size Spark reports for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the row count up to which a block is never split."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_input_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if its files are too small to give every core a partition."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, df.columns[0])
        if _estimate_input_bytes(df) < num_cores * MIN_SPLIT_BYTES
        else df
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count that scales with the input file size, keeping partition size bounded."""
    spark = df.sparkSession
    input_bytes = _estimate_input_bytes(df)
    bytes_per_task = int(
        spark.conf.get(TASK_INPUT_BYTES_SETTING, str(TASK_INPUT_BYTES))
    )
    return max(
        shuffle_partitions(spark),
        input_bytes // bytes_per_task if input_bytes < _UNKNOWN_BYTES else 0,
    )
