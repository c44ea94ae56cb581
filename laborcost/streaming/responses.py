"""Streaming upkeep of the latest successful response per request and of the
factor tables derived from them.

Failed fetches never replace a success. When a micro-batch brings a newer
successful response for a request, the factor tables of that source are
derived again from the chosen responses and replace the earlier ones by
their keys; rows that only a superseded response gave go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborcost import schemas
from laborcost.operators import factors
from laborcost.sources.responses import record_payload_scan, series_payload_scan
from laborcost.sources.storage import saved
from laborcost.streaming.deliveries import run_available
from laborcost.streaming.logs import KeyedLog, Log

REQUEST_KEYS = ["source", "request"]
MULTIPLIER = T.StructType([
    T.StructField("group", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("salary_to_total_compensation", T.DoubleType()),
])
USE_RATIOS = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("ti_coe", T.DoubleType()),
    T.StructField("gos_coe", T.DoubleType()), T.StructField("top_coe", T.DoubleType()),
])
INPUT_RATIOS = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("naics", T.StringType()),
    T.StructField("top_coe", T.DoubleType()), T.StructField("ii_coe", T.DoubleType()),
    T.StructField("gos_coe", T.DoubleType()), T.StructField("enepsi_coe", T.DoubleType()),
])


def responses_stream(spark: SparkSession, source: str, max_files: int = 1000) -> DataFrame:
    return spark.readStream.schema(schemas.API_RESPONSES).option("maxFilesPerTrigger", max_files).parquet(source)


class LatestResponses:
    """Keeps all successful responses in a log under ``folder``, and says which is the latest of every request."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = Log(spark, f"{folder}/responses", schemas.API_RESPONSES, "source")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch.where(F.col("status") == 200))

    def run(self, stream: DataFrame, checkpoint: str):
        return run_available(stream, lambda df, i: self.merge(df, i), checkpoint)

    def table(self) -> DataFrame:
        latest = F.max_by(F.struct("response_id", "fetched_at"), F.struct("fetched_at", "response_id"))
        return self.log.read().groupBy(*REQUEST_KEYS).agg(latest.alias("latest")).select(*REQUEST_KEYS, "latest.*")

    def chosen(self, source: str) -> DataFrame:
        """The latest responses of a source with their bodies, each once."""
        ids = self.table().where(F.col("source") == source).select("response_id")
        return self.log.read().where(F.col("source") == source).join(ids, "response_id", "left_semi").dropDuplicates(["response_id"])


class FactorTables:
    """Multiplier, use-ratio and input-ratio tables kept current from the
    latest successful responses."""

    def __init__(self, spark: SparkSession, folder: str):
        self.latest = LatestResponses(spark, folder)
        self.multiplier = KeyedLog(spark, f"{folder}/multiplier", MULTIPLIER, ["group", "year"])
        self.use = KeyedLog(spark, f"{folder}/use_ratios", USE_RATIOS, ["year"])
        self.inputs = KeyedLog(spark, f"{folder}/input_ratios", INPUT_RATIOS, ["year", "naics"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.latest.merge(batch, batch_id)
        changed = self.latest.table().join(batch.select("response_id"), "response_id", "left_semi").select("source").distinct()
        derived = {
            "series": (self.multiplier, lambda rows: factors.compensation_multiplier(series_payload_scan(rows))),
            "use_table": (self.use, lambda rows: factors.use_table_ratios(record_payload_scan(rows))),
            "accounts": (self.inputs, lambda rows: factors.input_cost_ratios(factors.account_measures(record_payload_scan(rows)))),
        }
        for source in {r["source"] for r in changed.collect()} & derived.keys():
            table, derive = derived[source]
            new = saved(derive(self.latest.chosen(source)), "factor-tables")
            table.replace(new, table.read().select(*table.keys).union(new.select(*table.keys)), batch_id)

    def run(self, stream: DataFrame, checkpoint: str):
        return run_available(stream, lambda df, i: self.merge(df, i), checkpoint)
