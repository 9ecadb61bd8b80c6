"""Read a log as a stream and commit each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.functions.clock import timestamp_lit
from tillflow.model.schema import primary_key
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import materialize, new_scratch_path, working_tables
from tillflow.sources.shop import Shop, empty_shop
from tillflow.sources.snapshots import Change, Draft
from tillflow.streaming.backfill import Backfill

# Approximate input size of each micro-batch when processing a backlog.
BATCH_BYTES_SETTING = "spark.tillflow.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class FeedSpec:
    """The ops and columns to read from a log; None means all. The id, both timestamps and `op` are always included."""

    log: str
    ops: Sequence[str] | None = None
    columns: Sequence[str] | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Filter log rows to the feed's ops and select its columns."""
        df = df if self.ops is None else df.where(col("op").isin(*self.ops))
        return (
            df
            if self.columns is None
            else df[primary_key(self.log), "ts", "logged_at", "op", *self.columns]
        )


class LogStream:
    """Streams a feed's rows from an inbox directory or a backfill."""

    def __init__(
        self,
        shop: Shop,
        feed: FeedSpec,
        output_dir: str | None,
        inbox: str | None,
        batches: int,
    ):
        self.output = Folder(shop.spark, output_dir or new_scratch_path(shop.spark))
        self.no_rows = feed.of(empty_shop(shop.spark)[feed.log])
        # True while the current batch is known to be the log's final batch.
        self.is_closing = False
        self._shop = shop
        self._feed = feed
        self._inbox = inbox
        self._batches = batches
        self._batch_id = -1

    def state(self) -> Shop | None:
        """Return the tables as of the last committed batch."""
        state = Shop.latest(self._shop.spark, self.output.path)
        if state and "batch_id" not in state.notes:
            raise ValueError(
                f"{self.output.path} holds the output of a batch job; a stream needs a folder of its own"
            )
        return state

    def draft(self, base: Shop) -> Draft[Shop]:
        """Start a snapshot draft for the current batch."""
        draft = base.draft(self.output.path)
        draft.notes |= {"batch_id": self._batch_id, "version": draft.version}
        return draft

    def run(
        self,
        initial_changes: dict[str, Change],
        on_batch: Callable[[Shop, DataFrame], None],
        stateful_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Shop:
        """Process all available input and return the resulting tables.

        `initial_changes` sets up the job's tables before the first batch. `stateful_transform` may aggregate the
        stream, in which case `on_batch` receives the updated groups. `on_batch` must commit a `draft`, because its
        intermediate tables are dropped when it returns.
        """
        spark = self._shop.spark

        def process_batch_once(batch: DataFrame, batch_id: int) -> None:
            state, self._batch_id = self.state(), batch_id
            with working_tables(spark):
                # Materializing the batch commits Spark's state store, so do it even for a replayed batch. Reading it
                # back in the job's session restores adaptive query execution, which stateful streaming disables.
                batch = materialize(batch, spark)
                if batch_id > state.notes["batch_id"]:
                    on_batch(state, batch)

        def process_available_files(inbox: str) -> None:
            batch_bytes = spark.conf.get(
                BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES)
            )
            reader = spark.readStream.options(
                recursiveFileLookup="true", maxBytesPerTrigger=batch_bytes
            )
            query = (
                stateful_transform(
                    self._feed.of(reader.schema(self.no_rows.schema).parquet(inbox))
                )
                .writeStream.outputMode("update")
                .option("checkpointLocation", self.output / "_checkpoint")
                .foreachBatch(process_batch_once)
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()

        if self.state() is None:
            self.draft(self._shop).commit(**initial_changes)
        if self._inbox:
            process_available_files(self._inbox)
        else:
            backfill = Backfill(
                self._feed.of(self._shop[self._feed.log]), self.output, self._batches
            )
            for is_last in backfill.deliveries():
                self.is_closing = is_last
                process_available_files(backfill.inbox.path)
        return self.state()

    def close(self, on_batch: Callable[[Shop, DataFrame], None]) -> Shop:
        """Close the stream by running a final, empty batch."""
        state = self.state()
        self.is_closing, self._batch_id = True, state.notes["batch_id"]
        with working_tables(state.spark):
            on_batch(state, self.no_rows)
        return self.state()


def get_new_log_rows(df: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return the deduplicated log rows that are not already in any of `tables`.

    Duplicates share the same `logged_at`, so only that range of each table is scanned, no matter how long ago the
    original arrived.
    """
    id_column = df.columns[0]
    min_logged_at, max_logged_at = df.agg(
        F.min("logged_at"), F.max("logged_at")
    ).first()
    new_rows = df.distinct()
    for table in tables if min_logged_at else ():
        existing_rows = table.where(
            col("logged_at").between(
                timestamp_lit(min_logged_at), timestamp_lit(max_logged_at)
            )
        )
        new_rows = new_rows.join(existing_rows, id_column, "left_anti")
    return new_rows
