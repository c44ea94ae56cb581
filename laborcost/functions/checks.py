"""Checks that stop the job with a message instead of letting bad data through.

A check sits inside the value it guards (``checked``): a filter on the same
row could be evaluated first, for example a null test the optimizer infers
for an ``explode``, and drop the row silently. ``require`` is for filters that
no other predicate accompanies.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fail(message: str | Column) -> Column:
    """A Column that raises ``message`` when evaluated."""
    msg = message if isinstance(message, Column) else F.lit(message)
    return F.raise_error(msg)


def require(condition: Column, message: str | Column) -> Column:
    """True where ``condition`` holds; raises ``message`` where it is false or null."""
    return F.when(condition, F.lit(True)).otherwise(fail(message))


def checked(value: Column, condition: Column, message: str | Column) -> Column:
    """``value`` where ``condition`` holds; raises ``message`` where it is false or null."""
    return F.when(condition, value).otherwise(fail(message))
