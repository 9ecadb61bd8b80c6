"""Regex match spans and interval joins, using only built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array, doubling the stride at each step."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step
        )

    return let(numbers, scan)


def match_spans(
    text: Column,
    pattern: Column,
    group: int = 0,
    measure: Callable[[Column], Column] = length,
) -> Column:
    """Return the `(start, end)` offsets of a capture group in each leftmost, non-overlapping match.

    Spark does not report match offsets, so they are derived from the cumulative lengths of matches and gaps. `measure`
    computes these lengths, in code points by default. The group must end where the match ends, and the pattern must
    not match the empty string.
    """

    def compute_spans(captures: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(captures))
        lengths = zip_with(
            gaps,
            regexp_extract_all(text, pattern, 0),
            lambda gap, match: measure(gap) + measure(match),
        )
        spans = zip_with(
            captures,
            running_totals(lengths),
            lambda capture, end: struct(
                (end - measure(capture)).alias("start"), end.alias("end")
            ),
        )
        return when(size(captures) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, group), compute_spans)


def text_key() -> Column:
    """Build a composite key that distinguishes texts with the same or a null `doc_id`. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("key")


def interval_join(
    spans_df: DataFrame, other_df: DataFrame, on: Sequence[str], reach: int, cell: int
) -> DataFrame:
    """Join each span to every `other` span with the same join key less than `reach` away. Use 0 to require overlap.

    Spans are joined on bins of width `cell`, so the cost scales with the number of nearby spans rather than the text
    length. A pair appears once per shared bin.
    """

    def explode_bins(margin: int) -> Column:
        first = col("start") - margin
        last = col("end") + margin - 1
        return explode(sequence(floor(first / cell), floor(last / cell))).alias("cell")

    binned_df = other_df.select(
        *on, struct(*other_df.drop(*on).columns).alias("other"), explode_bins(0)
    )
    is_near = (col("other.start") < col("end") + reach) & (
        col("start") - reach < col("other.end")
    )
    return (
        spans_df.select("*", explode_bins(reach))
        .join(binned_df, [*on, "cell"])
        .where(is_near)
        .drop("cell")
    )
