"""Arithmetic helpers with explicit null, zero and rounding rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborcost.functions.checks import fail

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point ratio; null when either side is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp_nonnegative(c: Column) -> Column:
    """Floors a value at zero; a null stays null (``greatest`` would skip it)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c < 0, F.lit(0.0)).otherwise(c)


def round_half_even(c: Column) -> Column:
    """Rounds to a whole number, ties to even, as a BIGINT; null stays null."""
    return F.bround(c, 0).cast("long")


def sum_if_complete(c: Column) -> Column:
    """Aggregate sum that is null if any input is null (Spark's ``sum`` skips nulls)."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def decimal_or_null(text: Column) -> Column:
    """Decimal text to DOUBLE; other text, such as ``NaN`` or ``5d``, gives null."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def parse_decimal_strict(text: Column, what: str) -> Column:
    """Text to DOUBLE; null stays null, unparseable text fails the job."""
    parsed = decimal_or_null(text)
    return (F.when(text.isNull(), F.lit(None).cast("double"))
            .when(parsed.isNull(), fail(F.concat(F.lit(f"not a number in {what}: "), text)))
            .otherwise(parsed))


def parse_integer_strict(text: Column, what: str, to: str = "long") -> Column:
    """Integer text to an integer type; anything else, null and numbers out of range included, fails the job."""
    return (F.when(text.rlike(_INTEGER_TEXT) & text.try_cast(to).isNotNull(), text.try_cast(to))
            .otherwise(fail(F.concat(F.lit(f"not integer text in {what}: "),
                                     F.coalesce(text, F.lit("null"))))))
