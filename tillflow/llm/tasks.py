"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillflow.llm.ragged import chunk_by_size

# Spark sizes Arrow batches by row count. Intermediate arrays are many times larger than the text, so slice by bytes.
SLICE_BYTES = 3 * 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Just under two slices, because Spark closes a batch only after adding the row that exceeds the limit.
SMALL_BATCH_BYTES = 2 * SLICE_BYTES - 2**18


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size, unless it is already configured on the session.

    Several copies of each batch are held off-heap, which leaves little memory for a worker's own tables.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def release_unused_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise retain it across later jobs."""
    pa.default_memory_pool().release_unused()
    # Without an explicit trim, glibc releases memory only from the top of the heap.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_slices(texts: pa.Array) -> list[slice]:
    """Return slices of roughly `SLICE_BYTES` each, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly `SLICE_BYTES` of the given column."""
    release_unused_memory()
    for batch in filter(len, batches):
        yield from (batch[chunk] for chunk in text_slices(batch[column]))
        pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array], column: str, return_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice at a time, producing one result per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in text_slices(texts)])

    return arrow_udf(apply, return_type)(sanitize_text(column))


class WorkerCachedBroadcast:
    """Broadcasts a factory whose result is built lazily, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], object]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self):
        """Return this worker's cached value, building it on first use."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]

    def release(self) -> None:
        """Unpersist the broadcast on the executors. It is sent again if a task needs it."""
        self._slot.unpersist()
