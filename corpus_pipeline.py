"""Prepares a corpus for training: from raw documents to packed sequences.

``STAGES`` are applied in order. Each takes the documents that the one before
it left and returns documents with the same columns; the last returns the pieces
of packed sequences. Between stages the documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.llm import decontamination, line_chunks, near_copies, packing, quality
from laborcost.llm.marks import split_by_marks
from laborcost.llm.queries import table
from laborcost.sources.storage import saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return quality.keep_good(docs, quality.train(docs, table(spark, folder, "labels")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages that stand in an earlier document, and documents of which nothing is left."""
    found = line_chunks.remove_repeats(docs)
    return found.where((F.col("n_removed") == 0) | F.col("doc.text").rlike(r"[^\x20\x09-\x0D]")).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near copies, and every row without words.

    The row with the smallest id stays, a missing id being the last; of equal ids that
    with the smallest digest of its text; and of rows equal in both, the first by all columns.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.unhex(F.md5("text")).alias("digest"))
    rows = docs.select(F.struct("*").alias("doc"), "text", place.alias("place"))
    found = near_copies.near_copies(rows, id_column="place").where("n_shingles > 0")
    several = saved(found.groupBy("place").agg(F.first(F.col("place") == F.col("group")).alias("stays"), F.count("*").alias("n"))
                    .where("n > 1 or not stays"), "corpus")
    # Apart from the other rows, so that only texts of repeated rows are gathered.
    repeated = saved(several.where("stays").select("place"), "corpus")
    one = rows.join(repeated, "place").groupBy("place").agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
    return rows.join(several, "place", "left_anti").select("doc.*").unionByName(one.select("doc.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, folder, "benchmark")).where("hit is not null")
    keys = saved(leaks.select("key").distinct(), "corpus")
    rows = docs.select(F.struct("*").alias("doc"), decontamination.text_key(F.col("text")).alias("key"))
    marked, others = split_by_marks(rows, F.col("key"), keys)
    return marked.join(keys, "key", "left_anti").select("doc.*").unionByName(others.select("doc.*"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in full training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_passages),
    ("near copies", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus")
    return docs
