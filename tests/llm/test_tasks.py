"""Python workers receive size-limited Arrow batches, and the session config is restored afterwards."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from tests.support import settings
from tillflow.llm.tasks import BATCH_BYTES_SETTING, SLICE_BYTES, small_batches


def test_batch_size_is_limited_only_inside_context_manager(spark):
    def get_max_batch_bytes() -> int:
        texts = spark.range(2000, numPartitions=1).select(
            repeat(lit("x"), 10_000).alias("text")
        )
        sizes = texts.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n bigint",
        )
        return max(row.n for row in sizes.collect())

    with small_batches(spark):
        assert get_max_batch_bytes() <= 2 * SLICE_BYTES
    assert get_max_batch_bytes() > 2 * SLICE_BYTES


def test_explicit_batch_size_is_preserved(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "32m"}):
        with small_batches(spark):
            assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
