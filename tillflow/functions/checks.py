"""Row validation helpers: enum checks, range checks, and reporting the first violated rule."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, lower, try_element_at, when


def first_matching_case(**cases: Column) -> Column:
    """Return the name of the first true condition. Chain `.otherwise(...)` to set the success value."""
    (name, condition), *rest = cases.items()
    return reduce(
        lambda acc, case: acc.when(case[1], case[0]), rest, when(condition, name)
    )


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false (SQL `IS TRUE`)."""
    return coalesce(condition, lit(False))


def is_not_true(condition: Column) -> Column:
    """Return true if the condition is false or null, so that a null input fails validation."""
    return ~holds(condition)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true. The result is never null."""
    return holds(reduce(lambda left, right: left | right, conditions, lit(False)))


def is_in_enum(value: Column | str, *allowed_values: str) -> Column:
    """Check enum membership case-insensitively, without trimming whitespace."""
    return lower(value).isin([entry.lower() for entry in allowed_values])


def normalize_enum(value: Column | str, allowed_values: Sequence[str]) -> Column:
    """Return the canonical spelling of an enum value, or null if it is not in the enum."""
    canonical_map = create_map(
        *(lit(text) for entry in allowed_values for text in (entry.lower(), entry))
    )
    return try_element_at(canonical_map, lower(value))


def is_out_of_range(value: Column, bounds: tuple[int, int | None]) -> Column:
    """Check whether the value is outside the inclusive bounds. A null value returns null and is not a violation."""
    lower_bound, upper_bound = bounds
    return (
        value < lower_bound
        if upper_bound is None
        else ~value.between(lower_bound, upper_bound)
    )
