"""Column expressions for monetary amounts and counts. Monetary values use decimal types end to end."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, when

from tillflow.model.policy import AMOUNT_PER_POINT

PRICE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(38,2)"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TYPE`, the output type for sums and products of prices."""
    return (col(amount) if isinstance(amount, str) else amount).cast(MONEY_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0).cast("tinyint"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def calculate_loyalty_points(total: Column) -> Column:
    """Calculate loyalty points for an order total. Rounds down, so any negative total deducts points."""
    return floor(total / AMOUNT_PER_POINT).cast("bigint")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)
