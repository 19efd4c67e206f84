"""Deterministic means, ratios and rounding that do not depend on summation order."""

from decimal import Decimal

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_number,
    lit,
    log1p,
    nanvl,
    try_divide,
    when,
)

from hazelake.schemas import AMOUNT, AMOUNT_SUM, COORDINATE, DOUBLE, LONG

MILLION = 1_000_000


def to_amount(value: Column) -> Column:
    """Cast a double to six decimal places, rounding half away from zero; null if non-finite or too large."""
    return value.try_cast(AMOUNT)


def to_coordinate(degrees: Column) -> Column:
    """Cast degrees to six decimal places, rounding half away from zero; null if non-finite or too large."""
    return degrees.try_cast(COORDINATE)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def log_level(concentration: Column) -> Column:
    """Return ln(1 + concentration), a scale on which sensor errors are additive. Clamp negatives to 0."""
    return log1p(when(concentration < 0, 0).otherwise(concentration))


def split_amount(amount: Column) -> tuple[Column, Column]:
    """Split a six-decimal amount into whole units and remaining millionths.

    Spark sums high-precision decimals as heap objects. Summing these two integers is several times
    faster and equally exact, and supports trillions of rows per group without overflow.
    """
    millionths = (amount * MILLION).cast(LONG)
    return call_function("div", millionths, lit(MILLION)), millionths % MILLION


def join_amount(units: Column, millionths: Column) -> Column:
    """Combine summed units and summed millionths into an exact decimal total."""
    return (units + millionths * lit(Decimal(1) / MILLION)).cast(AMOUNT_SUM)


def exact_sum(amount: Column) -> Column:
    """Return an aggregate expression for the exact sum of six-decimal amounts."""
    return join_amount(*map(F.sum, split_amount(amount)))


def exact_mean(total: Column, count: Column) -> Column:
    """Divide a six-decimal total by a count, returning the nearest double; null if the count is zero."""
    return try_divide((total * MILLION).cast(DOUBLE), count.cast(DOUBLE) * MILLION)


def rounded_ratio(numerator: Column, count: Column) -> Column:
    """Divide an exact number by a count, rounding half away from zero to one decimal place.

    ``round(avg(...), 1)`` rounds twice, which misrounds values just below a midpoint in large groups.
    """
    twentieths = call_function("div", numerator * 20, when(count != 0, count))
    return F.round(twentieths / 2) / 10


def trailing_sum(value: Column, window: WindowSpec, span: int) -> Column:
    """Return a rolling sum over the last ``span`` steps of a window ordered by an integer column.

    Spark recomputes a sliding frame for each row; two cumulative sums cost the same for any span.
    """
    cumulative_sum, sum_before_span = (
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, frame_end))
        for frame_end in (Window.currentRow, -span)
    )
    return cumulative_sum - coalesce(sum_before_span, lit(0))


def pass_rate(passed: Column, checked: Column) -> Column:
    """Return the percentage passed, to two decimal places, or 0 if nothing was checked.

    ``format_number`` rounds the binary floating-point value half to even, unlike ``round`` and
    ``bround``: 1 of 4000 gives 0.03 and 3 of 4000 gives 0.07.
    """
    rate = format_number(try_divide(100.0 * passed, checked), 2).cast(DOUBLE)
    return coalesce(rate, lit(0.0))
