"""Joins of few keys with many large rows, in which only the rows that may match move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.sources.storage import saved

# Keys are hashed to so many marks, which every task gets: at most 8 MB.
MARKS = 1 << 20


def split_by_marks(rows: DataFrame, key: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be one of ``wanted`` (a table of one column), and those whose key is none of them.

    Neither part is shuffled. The first still has to be joined with the keys, since
    different keys may have one mark. A null key is hashed like others.
    """
    mark = lambda value: F.pmod(F.xxhash64(value), F.lit(MARKS))
    marks = F.broadcast(saved(wanted.select(mark(F.col(wanted.columns[0])).alias("mark_of_wanted_key")).distinct(), "marks"))
    same = mark(key) == F.col("mark_of_wanted_key")
    return rows.join(marks, same, "left_semi"), rows.join(marks, same, "left_anti")
