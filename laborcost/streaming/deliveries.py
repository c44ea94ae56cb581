"""Streaming ingest of survey worksheet rows and the jobs that follow it.

Deliveries may arrive in any order and long after each other. All are kept in a log,
in which a later delivery of a path stands for all its rows and an earlier one arriving
late changes nothing. No watermark is used, since a redelivery can come at any time.
The log is divided by survey year, so following up on a delivery reads its year only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborcost import schemas
from laborcost.operators import wages
from laborcost.sources.storage import saved
from laborcost.sources.survey_files import current_survey_rows, is_survey_file, survey_year
from laborcost.streaming.logs import KeyedLog, Log

SURVEY_YEAR = "survey_year"
# Places of rows are hashed to so many marks; those of repeated rows are sent to every task.
MARKS = 1 << 22
PANEL = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("naics", T.StringType()), T.StructField("tot_emp", T.LongType()),
    T.StructField("a_mean", T.DoubleType()),
])
EVENTS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("previous_at", T.TimestampType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_changed", T.LongType()),
])
FINGERPRINTS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("sheet_idx", T.IntegerType()), T.StructField("row", T.IntegerType()),
    T.StructField("digest", T.LongType()), T.StructField(SURVEY_YEAR, T.IntegerType()),
])


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """The rows of every path's latest delivery, equal ones once.

    Equal rows have equal places, and few places come twice. So only places are shuffled to
    find those, and then the rows whose place may be one of them; all others stay where they are.
    """
    latest = saved(rows.groupBy("path").agg(F.max("ingested_at").alias("ingested_at")), "latest")
    current = rows.join(latest, ["path", "ingested_at"], "left_semi").select(*rows.columns)
    place = F.xxhash64("path", "ingested_at", "sheet_idx", "row")
    twice = current.groupBy(place.alias("place")).count().where("count > 1")
    # Shortened, so that the table which every task gets is bounded.
    mark = lambda value: F.pmod(value, F.lit(MARKS))
    marks = F.broadcast(saved(twice.select(mark(F.col("place")).alias("mark")).distinct(), "repeated-places"))
    same = mark(place) == F.col("mark")
    return current.join(marks, same, "left_anti").unionByName(current.join(marks, same, "left_semi").distinct())


def wage_rows_stream(spark: SparkSession, source: str, max_files: int = 1000) -> DataFrame:
    """Worksheet rows read as a stream of Parquet files under ``source``, at most
    ``max_files`` in a micro-batch."""
    return spark.readStream.schema(schemas.WAGE_ROWS).option("maxFilesPerTrigger", max_files).parquet(source)


def run_available(stream: DataFrame, handler, checkpoint: str):
    """Processes everything available in micro-batches, then stops. Progress is
    kept in ``checkpoint``, so a later run resumes after the last batch."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


class DeliveryIngest:
    """Keeps all deliveries of worksheet rows in a log under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = Log(spark, f"{folder}/deliveries", T.StructType([*schemas.WAGE_ROWS.fields, T.StructField(SURVEY_YEAR, T.IntegerType())]), SURVEY_YEAR)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch.withColumn(SURVEY_YEAR, survey_year(F.col("path"))))

    def of_years(self, years: list[int | None]) -> DataFrame:
        """All deliveries of the survey files of these years."""
        year = F.col(SURVEY_YEAR)
        return self.log.read().where(year.isin([y for y in years if y is not None]) | (year.isNull() if None in years else F.lit(False))).drop(SURVEY_YEAR)

    def run(self, stream: DataFrame, checkpoint: str):
        return run_available(stream, lambda df, i: self.merge(df, i), checkpoint)

    def table(self) -> DataFrame:
        return latest_deliveries(self.log.read().drop(SURVEY_YEAR))


class IncrementalWagePanel:
    """Keeps the wage panel current as deliveries stream in. Only the
    (year, sector) groups that a micro-batch's paths have or had are computed again,
    from the deliveries of the batch's survey years; groups left without observations
    are removed."""

    def __init__(self, spark: SparkSession, folder: str, cells: DataFrame):
        self.ingest = DeliveryIngest(spark, folder)
        self.panel = KeyedLog(spark, f"{folder}/wage_panel", PANEL, ["year", "naics"])
        self.cells = cells

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.ingest.merge(batch, batch_id)
        path = F.col("path")
        paths = saved(batch.select("path").distinct().select("path", survey_year(path).alias("year"), is_survey_file(path).alias("selected")), "batch-paths")
        rows = self.ingest.of_years([r.year for r in paths.select("year").distinct().collect()])
        survey = rows.where((F.col("sheet_idx") == 1) & F.col("naics").isNotNull())
        affected = saved(survey.join(paths.where("selected"), "path").select("year", "naics").distinct(), "affected")
        current = current_survey_rows(rows).join(affected, ["year", "naics"], "left_semi")
        self.panel.replace(wages.panel_of_rows(current, self.cells), affected, batch_id)

    def run(self, stream: DataFrame, checkpoint: str):
        return run_available(stream, lambda df, i: self.merge(df, i), checkpoint)

    def table(self) -> DataFrame:
        return self.panel.read()


def row_fingerprints(rows: DataFrame) -> DataFrame:
    """One digest per (path, delivery, sheet, row) over every other column;
    exact repeats within a delivery collapse."""
    others = [c for c in schemas.WAGE_ROWS.fieldNames() if c not in ("path", "ingested_at", "sheet_idx", "row")]
    digest = F.xxhash64(*[F.to_json(F.struct(F.col(c))) for c in others])
    return rows.select("path", "ingested_at", "sheet_idx", "row", digest.alias("digest")).distinct()


def revision_events(fingerprints: DataFrame) -> DataFrame:
    """Per path and delivery after its first: the previous delivery, the rows of
    the delivery, and the rows added, removed or changed since the previous one."""
    deliveries = fingerprints.select("path", "ingested_at").distinct()
    order = Window.partitionBy("path").orderBy("ingested_at")
    prev = (deliveries.withColumn("previous_at", F.lag("ingested_at").over(order))
            .where(F.col("previous_at").isNotNull()))
    cur = fingerprints.join(prev, ["path", "ingested_at"], "inner")
    before = fingerprints.select("path", F.col("ingested_at").alias("previous_at"), "sheet_idx", "row",
                                 F.col("digest").alias("old_digest"))
    both = cur.join(prev.join(before, ["path", "previous_at"], "inner"),
                    ["path", "ingested_at", "previous_at", "sheet_idx", "row"], "full_outer")
    changed = F.col("digest").isNull() | F.col("old_digest").isNull() | (F.col("digest") != F.col("old_digest"))
    return (both.groupBy("path", "ingested_at", "previous_at")
            .agg(F.count("digest").alias("n_rows"), F.count(F.when(changed, 1)).alias("n_changed")))


class RevisionEvents:
    """Keeps the revision events of every redelivered path under ``folder``. Row
    fingerprints of all deliveries are logged, and the events of a micro-batch's
    paths are computed again from those of its survey years."""

    def __init__(self, spark: SparkSession, folder: str):
        self.prints = Log(spark, f"{folder}/fingerprints", FINGERPRINTS, SURVEY_YEAR)
        self.events = KeyedLog(spark, f"{folder}/revision_events", EVENTS, ["path"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.prints.append(row_fingerprints(batch).withColumn(SURVEY_YEAR, survey_year(F.col("path"))))
        paths = batch.select("path", survey_year(F.col("path")).alias(SURVEY_YEAR)).distinct()
        # The years prune the log's folders.
        same = F.col("p.path") == F.col("f.path")
        prints = (self.prints.read().alias("f").join(paths.alias("p"), same & F.col(f"p.{SURVEY_YEAR}").eqNullSafe(F.col(f"f.{SURVEY_YEAR}")), "left_semi")
                  .drop(SURVEY_YEAR).distinct())
        self.events.replace(revision_events(prints), paths, batch_id)

    def run(self, stream: DataFrame, checkpoint: str):
        return run_available(stream, lambda df, i: self.merge(df, i), checkpoint)

    def table(self) -> DataFrame:
        return self.events.read()


_OTHER_COLUMNS = ", ".join(c for c in schemas.WAGE_ROWS.fieldNames()
                           if c not in ("path", "ingested_at", "sheet_idx", "row"))

REVISION_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM wage_rows),
d AS (SELECT DISTINCT path, ingested_at FROM wage_rows),
e AS (
  SELECT * FROM (SELECT path, ingested_at,
                        lag(ingested_at) OVER (PARTITION BY path ORDER BY ingested_at) AS previous_at FROM d)
  WHERE previous_at IS NOT NULL
),
cur AS (
  SELECT e.path, e.ingested_at, e.previous_at, r.sheet_idx, r.row, (""" + _OTHER_COLUMNS + """) AS v
  FROM e JOIN r USING (path, ingested_at)
),
prev AS (
  SELECT e.path, e.ingested_at, e.previous_at, r.sheet_idx, r.row, (""" + _OTHER_COLUMNS + """) AS v
  FROM e JOIN r ON r.path = e.path AND r.ingested_at = e.previous_at
)
SELECT coalesce(c.path, p.path) AS path, coalesce(c.ingested_at, p.ingested_at) AS ingested_at,
       coalesce(c.previous_at, p.previous_at) AS previous_at, count(c.row) AS n_rows,
       count(*) FILTER (WHERE c.row IS NULL OR p.row IS NULL OR c.v IS DISTINCT FROM p.v) AS n_changed
FROM cur c FULL OUTER JOIN prev p
  ON c.path = p.path AND c.ingested_at = p.ingested_at AND c.sheet_idx = p.sheet_idx AND c.row = p.row
GROUP BY 1, 2, 3
"""
