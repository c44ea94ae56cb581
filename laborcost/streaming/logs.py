"""Append-only tables of streaming jobs.

A micro-batch only ever adds its own rows, as plain Parquet; readers pick what is
current. So the work of a batch does not grow with the table, nothing is rewritten or
deleted, and a batch that is replayed after a stop does no harm: it adds the same rows
again, and every reader takes equal rows for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class Log:
    """Rows as they arrived under ``folder``, in sub-folders by the column ``partition`` if given."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, partition: str | None = None):
        self.spark, self.folder, self.schema, self.partition = spark, folder.rstrip("/"), schema, partition
        self.append(spark.createDataFrame([], schema))  # makes the folder

    def append(self, rows: DataFrame) -> None:
        writer = rows.select(*self.schema.names).write.mode("append")
        if not self.partition:
            return writer.parquet(self.folder)
        # Tasks keep a file open for each sub-folder; else they would sort, and spill, all rows first.
        conf = rows.sparkSession.conf
        before = conf.get(_OPEN_FILES)
        conf.set(_OPEN_FILES, "50")
        try:
            writer.partitionBy(self.partition).parquet(self.folder)
        finally:
            conf.set(_OPEN_FILES, before)

    def read(self) -> DataFrame:
        """All rows written so far."""
        return self.spark.read.schema(self.schema).parquet(self.folder).select(*self.schema.names)


class KeyedLog:
    """Results that later micro-batches replace: those of a key are the ones that the last batch to touch it gave.
    A batch that touches a key and gives no rows for it removes it. Keys have no nulls."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]):
        self.keys, self.schema = keys, schema
        self.log = Log(spark, folder, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("touched", T.BooleanType())]))

    def replace(self, rows: DataFrame, touched: DataFrame, batch_id: int) -> None:
        """``rows`` are now all that there is of the keys in ``touched``."""
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema if f.name not in self.keys]
        marks = touched.select(*self.keys).distinct().select(*self.keys, *others, F.lit(True).alias("touched"))
        both = rows.select(*self.schema.names, F.lit(False).alias("touched")).unionByName(marks)
        self.log.append(both.withColumn("batch_id", F.lit(batch_id).cast("long")))

    def read(self) -> DataFrame:
        """The current rows of every key."""
        rows = self.log.read()
        last = rows.where("touched").groupBy(*self.keys).agg(F.max("batch_id").alias("batch_id"))
        return rows.where("not touched").join(last, [*self.keys, "batch_id"], "left_semi").select(*self.schema.names).distinct()
