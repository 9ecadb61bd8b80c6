"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, make_dt_interval, trunc, when

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_lit(ts: datetime) -> Column:
    """Create a `timestamp_ntz` literal. A plain `F.lit` would shift the value by the local time zone offset."""
    return lit(ts.isoformat()).cast("timestamp_ntz")


def interval_lit(duration: timedelta) -> Column:
    """Create a day-time interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def to_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return ((ts - timestamp_lit(EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a timestamp. Inverse of `to_micros`."""
    return timestamp_lit(EPOCH) + interval_lit(MICROSECOND) * micros


def trunc_to_month(ts: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(ts.cast("date"), "month")


def trunc_to_week(ts: Column) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(ts.cast("date"), "week")


def trunc_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def parse_date(text: Column) -> Column:
    """Parse a date strictly as `yyyy-MM-dd`, returning null if it is malformed or invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp strictly as `yyyy-MM-dd HH:mm:ss`, returning null if it is malformed or invalid."""
    return when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )
