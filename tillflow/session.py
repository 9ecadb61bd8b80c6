"""Spark settings that the jobs rely on."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CODEC_SETTING = "spark.sql.parquet.compression.codec"

RUNTIME_DEFAULTS = {
    # Without this, adaptive query execution skips skew join optimization whenever it would add a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON sent by callers may contain duplicate keys, in which case the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults for settings that are not already configured on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def compact_files(spark: SparkSession) -> Iterator[None]:
    """Use zstd compression for Parquet writes within the context, unless a codec is already configured."""
    if spark.conf.get(CODEC_SETTING, None) is not None:
        yield
        return
    spark.conf.set(CODEC_SETTING, "zstd")
    try:
        yield
    finally:
        spark.conf.unset(CODEC_SETTING)


def build_session(
    app_name: str = "tillflow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resources come from `spark-submit` or `settings`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Iterative and streaming jobs repeat their query plans. These two settings let them reuse generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return apply_defaults(builder.getOrCreate())
