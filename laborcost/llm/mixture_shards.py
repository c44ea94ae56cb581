"""Deals documents into shards that all hold the corpus's mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A rank over its
source's size is a fraction between 0 and 1, so sorting all rows by it interleaves
the sources in proportion, and equal cuts of that order give every shard its share of each.

No source or range of the order meets in one task: both orders are dealt into
buckets of even size, since hashes and fractions are even, and a table of the
buckets' counts turns a row's place in its bucket into its rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborcost.sources.storage import saved

# Rows that are ranked together, about.
BUCKET_ROWS = 200_000
_ROW = ["id", "size", "text_crc32"]


def _even(*values: Column | int) -> Column:
    """A number from 0 to below 1 for each row, evenly spread."""
    return F.pmod(F.xxhash64(*(v if isinstance(v, Column) else F.lit(v) for v in values)), F.lit(1 << 52)) / float(1 << 52)


def _counted_before(rows: DataFrame, bucket: str, *groups: str) -> DataFrame:
    """``before`` for each bucket of each group: the rows in its earlier buckets; and ``total``, those in all."""
    of_group = Window.partitionBy(*groups)
    earlier = of_group.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy(*groups, bucket).agg(F.count("*").alias("n"))
            .select(*groups, bucket, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(of_group).alias("total")))


def _described(docs: DataFrame, id_column: str, text_column: str) -> list[Column]:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return [F.col(id_column).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")]


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source") -> DataFrame:
    """Id, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0) of every row.

    Shards differ by one row at most; each source's part of them is as even as the
    many small sources allow, which start at random points. A null source is a source of its own, a null text is
    empty, and a null id is an id like others. Repeated rows each get a place.
    The same rows and seed give the same shards, whatever the order of the rows.
    """
    rows = saved(docs.select(*_described(docs, id_column, text_column), F.col(source_column).cast("string").alias("source"))
                 .withColumn("draw", _even(seed, *map(F.col, _ROW))), "mixture-shards")
    total = rows.count()
    buckets = total // BUCKET_ROWS + 1
    numbered = lambda column: F.floor(F.col(column) * buckets).cast("int")

    rows = rows.withColumn("bucket", numbered("draw"))
    counts = _counted_before(rows, "bucket", "source").withColumnRenamed("source", "of").withColumnRenamed("bucket", "in")
    place = F.row_number().over(Window.partitionBy("bucket", "source").orderBy("draw", *_ROW))
    # Every source starts at its own point, so small ones don't all fall on the same shards.
    fraction = (F.col("before") + F.col("place") - 1 + _even(seed, F.lit("start"), F.col("source"))) / F.col("total")
    ranked = saved(rows.withColumn("place", place).join(counts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
                   .select(*_ROW, "source", fraction.alias("fraction")).withColumn("bucket", numbered("fraction")), "mixture-shards")

    before = _counted_before(ranked.withColumn("all", F.lit(0)), "bucket", "all").select("bucket", "before")
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("fraction", "source", *_ROW))
    order = ranked.withColumn("place", place).join(before, "bucket").withColumn("at", F.col("before") + F.col("place") - 1)
    # A shard begins at the first place that is no smaller than its share of all rows.
    shard = F.expr(f"at * {shards} div {max(total, 1)}")
    return (order.withColumn("shard", shard).withColumn("slot", F.expr(f"at - (shard * {total} + {shards - 1}) div {shards}"))
            .select(F.col("id").alias(id_column), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 16, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source") -> None:
    """Writes the rows of ``docs`` with all their columns to ``folder``, one sub-folder ``shard=<n>`` for each
    shard; its files in the order of their names, and the rows in them, have the order of the slots."""
    described = _described(docs, id_column, text_column)
    copy = lambda *key: F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0)))
    plan = (assign_shards(docs, shards, seed, id_column, text_column, source_column).withColumnRenamed(id_column, "id")
            .withColumn("copy", F.row_number().over(Window.partitionBy(*_ROW).orderBy("shard", "slot"))))
    rows = docs.select(F.struct("*").alias("doc"), *described).withColumn("copy", copy(*_ROW)).alias("rows")
    same = F.col("rows.id").eqNullSafe(F.col("plan.id"))
    for column in ("size", "text_crc32", "copy"):
        same &= F.col(f"rows.{column}") == F.col(f"plan.{column}")
    placed = rows.join(plan.alias("plan"), same).select("doc", "shard", "slot")
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("doc", "shard").write.partitionBy("shard").parquet(folder)
