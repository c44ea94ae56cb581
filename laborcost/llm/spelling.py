"""Groups words that are spelled alike, by a search over a reduced alphabet.

Letters are hashed to a few symbols. Words that differ by one letter then have reduced
words that are equal or differ by one symbol. So every word lists all reduced words
within one edit of its own, few since there are few symbols, and is joined with the words
that have them. The words themselves decide whether a pair stays.

Most of the listed reduced words are those of no word at all. A table of marks, of
bounded size, tells most of them before they are shuffled; it cannot hide a pair.

Tables of words grow with the texts, and take far more memory than their compressed files
lead Spark to expect. So their joins are merge joins: none is sent through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.llm.words import BYTES, LOWER, hash_runs, scrambled, slices, text_bytes
from laborcost.sources.storage import saved

SYMBOLS = 8
# Marks of reduced words that occur; a power of two, eight to a byte.
MARKS = 1 << 26
_LETTER = ((BYTES | 32) >= 0x61) & ((BYTES | 32) <= 0x7A) & (BYTES < 0x80)
_LATIN = 0xC3  # the first byte of all characters from U+00C0 to U+00FF, and only of those
_FACTOR = 0x9E3779B97F4A7C15 | 1


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each text begins, and starts and ends of the longest runs of letters (A to Z and U+00C0 to U+00FF)."""
    data, at = text_bytes(texts)
    latin = data == _LATIN
    inside = _LETTER[data] | latin
    inside[1:] |= latin[:-1]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return data, at, np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """These runs of bytes as a column of text."""
    sizes = ends - starts
    at = np.concatenate([[0], np.cumsum(sizes)])
    every = data[np.arange(at[-1]) - np.repeat(at[:-1] - starts, sizes)]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(every)]).cast(pa.string())


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences, for all runs of letters in the column ``text``; A to Z are lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 23):
                data, _, starts, ends = letter_runs(part.column("text"))
                data, sizes = LOWER[data], ends - starts
                inside = np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
                _, first, n = np.unique(hash_runs(data[inside], sizes), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([_joined(data, starts[first], ends[first]), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbol (from 1) of every letter, and where each word begins, with the total at the end."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pa.compute.utf8_length(words).to_numpy()
    return scrambled(letters * np.uint64(_FACTOR)) % np.uint64(SYMBOLS) + np.uint64(1), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _powers(n: int) -> np.ndarray:
    powers = np.full(n + 1, _FACTOR, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def reduced_keys(words: pa.Array) -> np.ndarray:
    """A hash of each word's symbols."""
    symbols, at = _symbols(words)
    place = np.arange(len(symbols)) - np.repeat(at[:-1], np.diff(at))
    terms = np.concatenate([symbols * _powers(int(np.diff(at).max(initial=0)))[place], np.zeros(1, np.uint64)])
    sums = np.add.reduceat(terms, at[:-1]) if len(words) else np.zeros(0, np.uint64)
    return scrambled(np.where(np.diff(at) > 0, sums, np.uint64(0)))


def neighbour_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all reduced words within one edit of each word's own, and the words' places; some come up twice."""
    symbols, at = _symbols(words)
    sizes = np.diff(at)
    of = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(symbols)) - at[of]
    powers = _powers(int(sizes.max(initial=0)) + 1)
    with np.errstate(over="ignore"):
        so_far = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers[place], dtype=np.uint64)])
        whole = so_far[at[1:]] - so_far[at[:-1]]
        before = so_far[:-1] - so_far[at[of]]  # of each letter: the sum over those before it
        from_here = whole[of] - before
        back = np.uint64(pow(_FACTOR, -1, 1 << 64))
        without = before + (from_here - symbols * powers[place]) * back
        keys, places = [whole, without], [np.arange(len(words)), of]
        for symbol in range(1, SYMBOLS + 1):
            new = np.uint64(symbol) * powers[place]
            keys += [whole[of] - symbols * powers[place] + new, before + new + from_here * np.uint64(_FACTOR), whole + np.uint64(symbol) * powers[sizes]]
            places += [of, of, np.arange(len(words))]
    return scrambled(np.concatenate(keys)), np.concatenate(places)


def _marks(reduced: DataFrame) -> np.ndarray:
    """One bit for each hash of a reduced word modulo ``MARKS``. At most ``MARKS`` / 64 numbers reach the driver."""
    bit = F.pmod(F.col("key"), F.lit(MARKS))
    rows = reduced.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {MARKS}) % 64 as int))")).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return marks


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two of ``words`` (word, n) that differ by one inserted, deleted or replaced letter, both ways round."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = reduced_keys(batch.column("word"))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *batch.columns], names=["key", "near", "near_n"])

    reduced = saved(words.select("word", "n").mapInArrow(reduce, "key bigint, near string, near_n bigint"), "spelling")
    marks = words.sparkSession.sparkContext.broadcast(_marks(reduced))

    def list_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "word", 1 << 17):
                keys, places = neighbour_keys(part.column("word"))
                bit = keys % np.uint64(MARKS)
                met = (marks.value[(bit >> np.uint64(6)).astype(np.int64)].view(np.uint64) >> (bit & np.uint64(63))) & np.uint64(1) > 0
                keys, places = keys[met].view(np.int64), places[met]
                order = np.lexsort((keys, places))
                once = order[(np.diff(keys[order], prepend=0) != 0) | (np.diff(places[order], prepend=-1) != 0)]
                yield pa.RecordBatch.from_arrays([pa.array(keys[once]), *(c.take(pa.array(places[once])) for c in part.columns)], names=["key", "word", "n"])

    listed = words.select("word", "n").mapInArrow(list_neighbours, "key bigint, word string, n bigint")
    return listed.join(reduced.hint("merge"), "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for all ``forms`` (word, form): where the forms lead in the end. Each round doubles the steps that are taken at once."""
    steps = saved(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = saved(steps.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling")
        if longer.where("moved").isEmpty():
            return steps
        steps = longer.select("word", "root")


def group_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text_column: str = "text") -> DataFrame:
    """Every word of the texts with its usual spelling: ``word, form, root, n, n_near, form_n``.

    Words are the longest runs of letters (A to Z, lower-cased, and U+00C0 to U+00FF)
    with so many letters and occurrences (``n``) at least. ``n_near`` words differ from
    it by one letter. The most frequent of them (of equally frequent ones the first in
    code-point order) is its ``form`` if it has at least twice the occurrences, else
    ``form`` is null. ``root`` is where forms lead in the end, or the word itself.
    A null or empty text has no words; repeated rows each count.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    words = saved(count_words(texts).where((F.col("n") >= least_count) & (F.char_length("word") >= least_letters)), "spelling")
    usual = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = saved(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), usual.alias("usual")), "spelling")
    found = words.join(near.hint("merge"), "word", "left").withColumn("usual", F.when(F.col("usual.near_n") >= 2 * F.col("n"), F.col("usual")))
    found = saved(found.select("word", F.col("usual.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.col("usual.near_n").alias("form_n")), "spelling")
    roots = _roots(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
