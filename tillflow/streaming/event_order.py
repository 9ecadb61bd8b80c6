"""Process a stream in event-time order rather than arrival order.

A row is late if it was logged more than `LATE_ARRIVAL_THRESHOLD` after its event time; late rows go to a separate
table. All events older than the latest log time minus `LATE_ARRIVAL_THRESHOLD` are therefore complete and can be
finalized. Spark's built-in watermark cannot replace this rule: it is driven by event time and silently drops late rows.

State is stored in tables and updated by the batch operators, so skewed customer, product or token keys are split as
in any batch job. If files arrive out of order, the job reprocesses from the latest snapshot they don't affect.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillflow.functions.clock import timestamp_lit, interval_lit
from tillflow.model.policy import LATE_ARRIVAL_THRESHOLD
from tillflow.operators.traffic import is_late
from tillflow.sources.shop import Shop
from tillflow.sources.snapshots import Append, Change, CreateEmpty
from tillflow.streaming.log_stream import LogStream, get_new_log_rows

# State tables: rows received since the base snapshot, rows buffered for a later window, and late rows.
ARRIVED = "arrived_rows"
PENDING = "pending_rows"
LATE = "late_rows"


@dataclass(frozen=True)
class EventTimeWindow:
    """The event-time range that a batch finalizes, from `start` (inclusive) to `end` (exclusive).

    `rows` holds the deduplicated rows in the window and in the job's look-back period before it.
    """

    rows: DataFrame
    start: datetime
    end: datetime

    def contains(self, timestamp: Column) -> Column:
        """Check whether a timestamp is in the window. Every timestamp belongs to exactly one batch's window."""
        return (timestamp >= timestamp_lit(self.start)) & (
            timestamp < timestamp_lit(self.end)
        )


def _get_watermark(state: Shop) -> datetime:
    return datetime.fromisoformat(
        state.notes.get("settled_until", datetime.min.isoformat())
    )


def run_in_event_order(
    stream: LogStream,
    initial_changes: dict[str, Change],
    prepare: Callable[[DataFrame], DataFrame],
    process_window: Callable[[Shop, EventTimeWindow], dict[str, Change]],
    close: bool,
    look_back: timedelta = timedelta(),
) -> Shop:
    """Transform on-time rows with `prepare`, buffer them, and pass them to `process_window` one window at a time.

    A row is evicted once it is more than `look_back` behind the watermark. With `close`, all rows are finalized.
    """

    def on_batch(state: Shop, batch: DataFrame) -> None:
        ts = col("ts")
        min_event_time, max_logged_at = batch.agg(
            F.min(when(~is_late(), ts)), F.max("logged_at")
        ).first()
        batch_watermark = (
            datetime.max
            if stream.is_closing
            else (
                max_logged_at - LATE_ARRIVAL_THRESHOLD
                if max_logged_at
                else datetime.min
            )
        )
        watermark = max(_get_watermark(state), batch_watermark)

        base = state
        arrived_rows = prepare(batch.where(~is_late()))
        while min_event_time and min_event_time < _get_watermark(base):
            arrived_rows = arrived_rows.unionByName(base[ARRIVED])
            base = Shop.version(state.spark, stream.output.path, base.notes["base"])
        draft = stream.draft(
            replace(base, tables={**base.tables, LATE: state.tables[LATE]})
        )
        draft.notes |= {
            "settled_until": watermark.isoformat(),
            "base": base.notes["version"],
        }

        rows = base[PENDING].unionByName(draft.write(ARRIVED, arrived_rows))
        state_changes = {
            PENDING: rows.where(
                ts >= timestamp_lit(watermark) - interval_lit(look_back)
            ),
            LATE: Append(
                get_new_log_rows(
                    batch.where(is_late()).drop("password_hashed"), state[LATE]
                )
            ),
        }
        event_window = EventTimeWindow(
            rows.where(ts < timestamp_lit(watermark)).distinct(),
            _get_watermark(base),
            watermark,
        )
        draft.commit(**process_window(base, event_window), **state_changes)

    empty_prepared = CreateEmpty.like(prepare(stream.no_rows))
    empty_late = CreateEmpty.like(stream.no_rows.drop("password_hashed"))
    state = stream.run(
        initial_changes
        | {ARRIVED: empty_prepared, PENDING: empty_prepared, LATE: empty_late},
        on_batch,
    )
    return (
        stream.close(on_batch)
        if close and _get_watermark(state) < datetime.max
        else state
    )
