"""The operators applied to the tables of one input folder.

Every function takes a session and the folder, reads ``documents``, ``labels``,
``benchmark`` or ``pages`` there, and returns a row for each row it read (packing:
for each piece). Span digests are SHA-256 sums of ``kind:start:end`` lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.llm import (archives, credentials, decontamination, language_model, licenses, line_chunks, mixture_shards,
                           near_copies, packing, personal_data, quality)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _with_spans(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """A count for each of these kinds, a digest of their spans, and all spans as text."""
    count: Callable[[str], Column] = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in kinds),
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def credential_links(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and all spans."""
    return _with_spans(credentials.find_credentials(table(spark, folder, "documents")), credentials.BASE_KINDS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to keep."""
    docs = table(spark, folder, "documents")
    found = quality.judge(docs, quality.train(docs, table(spark, folder, "labels")))
    return found.select("doc_id", *quality.STATISTICS, "base_failed", "kept", "probability")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many of every document's words stand in benchmark passages, and in which items."""
    found = decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    size = lambda column: F.when(F.col(column).isNull(), 0).otherwise(F.size(column)).cast("long")
    return found.select("doc_id", "n_words", size("hit").alias("n_hit"), size("items").alias("n_items"),
                        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                        F.col("hit").isNotNull().alias("contaminated"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles, directly or through others."""
    found = near_copies.near_copies(table(spark, folder, "documents"), shingle=3, percent=90)
    return found.withColumnRenamed("group", "component_id")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document holds, says to apply, or names.

    The score is 1 for a document with a whole licence, 0.75 for one with a notice and 0.5 for one that only names a licence."""
    found = licenses.find_licenses(table(spark, folder, "documents"))
    named = F.transform("phrases", lambda p: p["label"])
    places = F.transform("phrases", lambda p: p["word"])
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), joined(named).alias("base_labels"), joined(F.concat(named, "licenses", "notices")).alias("labels"),
                        F.when(F.size("licenses") > 0, 1.0).when(F.size("notices") > 0, 0.75).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of related texts."""
    return packing.pack(table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a language model of nine tenths of them."""
    return language_model.score_texts(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to web archives and reads the archives back."""
    pages, target = table(spark, folder, "pages"), archives.archive_folder(spark)
    records = archives.read_archives(archives.write_archives(pages, target), target)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page").cast(kind).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                          F.col("type").alias("record_type"), F.col("original").cast(kind).alias("refers_to"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of lines that stand in an earlier one."""
    found = line_chunks.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc.doc_id", "n_lines", "n_removed", "doc.text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return _with_spans(personal_data.find_personal_data(table(spark, folder, "documents")), personal_data.BASE_KINDS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals every document into 16 shards with the same mixture of sources and as many rows each."""
    found = mixture_shards.assign_shards(table(spark, folder, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
