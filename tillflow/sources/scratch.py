"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return context.getCheckpointDir()


@cache
def _get_application_folder(context: SparkContext, shared: str) -> str:
    folder = Folder(SparkSession.active(), shared).create_child(
        f"tillflow-{context.applicationId}-{uuid4().hex}"
    )
    folder.discard_at_exit()
    return folder.path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch folder, valid until the enclosing `working_tables` exits."""
    return f"{_get_current_folder(spark)}/{uuid4().hex}"


def _get_current_folder(spark: SparkSession) -> str:
    return _working_folder.get() or _get_application_folder(
        spark.sparkContext, checkpoint_dir(spark)
    )


def _materialize_to_parquet(
    rows: DataFrame, spark: SparkSession, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, in its own session unless `spark` is given.

    This truncates the lineage and pins non-deterministic results. Parquet is used rather than
    `checkpoint()` so that downstream steps can prune columns and plan joins using the actual table size.
    """
    spark = spark or rows.sparkSession
    return _materialize_to_parquet(rows, spark, new_scratch_path(spark), compression)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables materialized within the context. Pass results to the yielded function to keep them."""
    parent_path = _get_current_folder(spark)
    temp_folder = Folder(spark, parent_path).create_child(uuid4().hex)
    token = _working_folder.set(temp_folder.path)
    try:
        yield lambda result: _materialize_to_parquet(
            result, spark, f"{parent_path}/{uuid4().hex}"
        )
    finally:
        _working_folder.reset(token)
        temp_folder.discard()
