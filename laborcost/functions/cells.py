"""Spreadsheet cell expressions. A cell is a number, a text, or blank."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborcost.functions.checks import fail

# Suppressed or unreadable survey cells are text; only text made of two or
# more ASCII digits is read as a number.
_DIGITS_ONLY = r"^[0-9]{2,}\z"


def whole_number(number: Column, what: str) -> Column:
    """A numeric cell as BIGINT; a fractional value fails the job (a cast would truncate it)."""
    return (F.when(number.isNull(), F.lit(None).cast("long"))
            .when(number != F.floor(number),
                  fail(F.concat(F.lit(f"fractional value in {what}: "), number.cast("string"))))
            .otherwise(number.cast("long")))


def parse_suppressed_number(cell: Column, what: str) -> Column:
    """Parses a survey cell: a whole number passes, digit-only text of length two or
    more is read, every other text or a blank cell is null, a fraction fails."""
    number, text = cell.getField("number"), cell.getField("text")
    from_text = F.when(text.rlike(_DIGITS_ONLY), text.try_cast("long"))
    return F.when(number.isNotNull(), whole_number(number, what)).otherwise(from_text)


def cell_text(text: Column, number: Column) -> Column:
    """A cell as text: its text, or its number written without a trailing ``.0``."""
    whole = (number == F.floor(number)) & (F.abs(number) < F.lit(1e15))
    as_text = F.when(whole, number.cast("long").cast("string")).otherwise(number.cast("string"))
    return F.coalesce(text, as_text)
