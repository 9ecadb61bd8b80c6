"""Backfill a stream from an archived log, delivered in parts in `logged_at` order."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.functions.clock import timestamp_lit
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import checkpoint_dir

BACKFILL_BATCHES = 3

# Marker files in the job's output folder that let a resumed run locate the delivered parts or detect completion.
_INBOX_NOTE = "_backfill_inbox"
_DONE_NOTE = "_backfill_done"


class Backfill:
    """Writes a log to an `inbox`, which is kept outside the job's output because raw rows may contain credentials."""

    def __init__(self, log: DataFrame, output_folder: Folder, n_parts: int):
        self._log = log
        self._output = output_folder
        self._n_parts = n_parts
        if output_folder.has(_INBOX_NOTE):
            self.inbox = Folder(
                output_folder.spark, output_folder.read_text(_INBOX_NOTE)
            )
        else:
            checkpoint_folder = Folder(
                output_folder.spark, checkpoint_dir(output_folder.spark)
            )
            self.inbox = checkpoint_folder.create_child(f"tillflow-inbox-{uuid4().hex}")
            output_folder.create_text(_INBOX_NOTE, self.inbox.path)

    def deliveries(self) -> Iterator[bool]:
        """Write the log to the inbox in equal `logged_at` intervals, yielding after each whether it was the last."""
        if self._output.has(_DONE_NOTE):
            return
        parts = self._parts()
        for part_number, part in enumerate(parts, start=1):
            if self.inbox.has(f"part-{part_number + 1}"):
                continue
            # Retry a partially written part. The resulting duplicates are harmless, as every job deduplicates.
            if not self.inbox.has(f"part-{part_number}/_SUCCESS"):
                part.write.mode("append").parquet(self.inbox / f"part-{part_number}")
            yield part_number == len(parts)
        self._output.create_text(_DONE_NOTE, "")
        self.inbox.discard_at_exit()

    def _parts(self) -> list[DataFrame]:
        start_time, end_time = self._log.agg(
            F.min("logged_at"), F.max("logged_at")
        ).first()
        parts, remaining = [], self._log
        for part_number in range(1, self._n_parts) if start_time else ():
            is_in_part = col("logged_at") <= timestamp_lit(
                start_time + (end_time - start_time) * part_number / self._n_parts
            )
            parts.append(remaining.where(is_in_part))
            remaining = remaining.where(~is_in_part)
        return [*parts, remaining]
