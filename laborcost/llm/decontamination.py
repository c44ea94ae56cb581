"""Finds benchmark passages in documents by winnowing, with Spark functions alone.

An item's windows are each ``WINDOW`` words in a row; a shorter item is one
window. Every window of a text is represented by the smallest hash among its
k-word grams, so equal windows always share a fingerprint, while a text keeps
only a fraction of its gram hashes. Fingerprints of documents and items are
joined, and around each hit the windows themselves are compared word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.llm.marks import split_by_marks
from laborcost.sources.storage import saved

WINDOW = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Lower-cased (A to Z only) runs of letters, digits and characters beyond ASCII; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def gram_size(window: int) -> int:
    """Words hashed together in windows of this size."""
    return max(1, window // 2)


def _run(array: str, start: Column, size: int) -> list[Column]:
    """``size`` elements from ``start`` (from 0) on. They are picked one by one, as a slice would copy the whole array first."""
    return [F.get(array, start + k) for k in range(size)]


def _grams(size: int) -> Column:
    """Hashes of every ``size`` words in a row of the column ``words``, which has at least that many."""
    return F.transform(F.sequence(F.lit(0), F.size("words") - size), lambda i: F.xxhash64(*_run("words", i, size)))


def _fingerprints(rows: DataFrame, windows: list[int]) -> DataFrame:
    """``rows`` with ``marks``: the distinct smallest gram hashes of its windows of these sizes."""
    columns = rows.columns
    for window in windows:
        width = window - gram_size(window) + 1
        smallest = lambda i: F.least(*_run("hashes", i, width)) if width > 1 else F.get("hashes", i)
        least = F.transform(F.sequence(F.lit(0), F.size("hashes") - width), smallest)
        rows = (rows.withColumn("hashes", F.when(F.size("words") >= window, _grams(gram_size(window))))
                .withColumn(f"marks{window}", F.when(F.col("hashes").isNotNull(), F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))))
    return rows.select(*columns, F.concat(*(f"marks{w}" for w in windows)).alias("marks"))


def _windows(rows: DataFrame, window: int, starts: Column | None = None) -> DataFrame:
    """``rows`` (key, words) to the start (from 0) and the words of each window, or of those at ``starts``."""
    starts = F.sequence(F.lit(0), F.size("words") - window) if starts is None else starts
    texts = F.transform(starts, lambda i: F.struct(i.alias("start"), F.concat_ws(" ", *_run("words", i, window)).alias("window")))
    return rows.where(F.size("words") >= window).select("key", F.explode(texts).alias("w")).select("key", "w.*")


def _occurrences(texts: DataFrame, marks: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``key, start, size, item``: where the items' windows occur in ``texts`` (key, words), near grams that are among ``marks``."""
    gram = gram_size(window)
    passages = saved(_windows(items.withColumnRenamed("item", "key"), window)
                     .select(F.col("key").alias("item"), "window").distinct(), "decontamination")
    # The last start is found first: beside the grams it would copy all words to each of them.
    long = texts.where(F.size("words") >= window).withColumn("last", F.size("words") - window)
    met = (long.select("key", "last", F.posexplode(_grams(gram))).join(marks, F.col("col") == F.col("mark"))
           .select("key", F.explode(F.sequence(F.greatest(F.col("pos") - (window - gram), F.lit(0)), F.col("pos"))).alias("start"), "last")
           .where("start <= last").groupBy("key").agg(F.collect_set("start").alias("starts")))
    return (_windows(long.drop("last").join(met, "key"), window, F.col("starts")).join(passages, "window")
            .select("key", "start", F.lit(window).alias("size"), "item"))


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """For every row its id, ``key`` (see ``text_key``), ``n_words``, ``hit`` (positions of the words
    inside occurring windows, from 0) and ``items`` (their ids as text, sorted); both null without a hit.

    Texts and items without words, or null, match nothing. A null item id counts
    as a hit but is not listed. Repeated rows each give a row; equal texts are compared once.
    """
    texts = docs.select(text_key(F.col(text_column)).alias("key"), F.col(text_column).alias("text"))
    parts = items.select(F.col(item_column).cast("string").alias("item"), words(F.col(item_text_column)).alias("words"))
    parts = saved(parts.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW))), "decontamination")
    sizes = sorted(r["size"] for r in parts.select("size").distinct().collect()) or [WINDOW]
    of_size = {n: parts.where(F.col("size") == n).select("item", "words") for n in sizes}

    rows = docs.select(F.col(id_column).alias("id"), text_key(F.col(text_column)).alias("key"), words(F.col(text_column)).alias("words"))
    rows = saved(_fingerprints(rows, sizes).select("id", "key", F.size("words").cast("long").alias("n_words"), "marks"), "decontamination")
    # A plain explode would let the optimizer test the array's size first, and hash all grams again for each of its elements.
    marks = saved(reduce(DataFrame.union, [_fingerprints(of_size[n], [n]).select(F.explode_outer("marks").alias("mark")) for n in sizes]).distinct(), "decontamination")
    hits = saved(rows.select("key", F.explode("marks").alias("mark")).join(marks, "mark").select("key").distinct(), "decontamination")
    # Of all texts only those with a hit move, and equal ones once from each task.
    near, _ = split_by_marks(texts, F.col("key"), hits)
    near = saved(near.groupBy("key").agg(F.first("text").alias("text")).join(hits, "key", "left_semi").select("key", words(F.col("text")).alias("words")), "decontamination")
    found = reduce(DataFrame.union, [_occurrences(near, marks, of_size[n], n) for n in sizes])
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("start", "size")),
                                                     lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))))
    leaks = found.groupBy("key").agg(covered.alias("hit"), F.sort_array(F.collect_set("item")).alias("items"))
    return rows.drop("marks").join(leaks, "key", "left").select(F.col("id").alias(id_column), "key", "n_words", "hit", "items")
