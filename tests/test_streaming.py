"""Streaming jobs against the batch answers, with deliveries arriving out of
order, a late redelivery, and a stop and restart in between. The redelivered
rows are made up for the test from the small tables."""

from __future__ import annotations

import tempfile

import duckdb

from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows, spark_rows
from laborcost import schemas
from laborcost.operators import factors, wages
from laborcost.sources.responses import chosen_response_ids
from laborcost.sources.tables import read_table
from laborcost.streaming import deliveries
from laborcost.streaming.deliveries import REVISION_EVENTS_SQL
from laborcost.streaming import responses as stream_responses
from laborcost.streaming.logs import KeyedLog, Log


def _delivery_files(spark, small, folder):
    """Survey rows split into one file per delivery, plus a later redelivery of
    one selected path with changed wages and a missing row."""
    rows = read_table(spark, small, "wage_rows")
    path = (rows.where(F.col("path").startswith("oesm12in4/") & F.col("path").contains("natsector"))
            .select("path").orderBy("path").first()["path"])
    redelivered = (rows.where((F.col("path") == path) & (F.col("row") != 2))
                   .withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 400 DAYS"))
                   .withColumn("a_mean", F.struct((F.col("a_mean.number") + 10).alias("number"),
                                                  F.col("a_mean.text").alias("text"))))
    early = rows.where(F.col("path") == path).withColumn(
        "ingested_at", F.col("ingested_at") - F.expr("INTERVAL 30 DAYS"))
    parts = [redelivered, rows, early]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/input/part={i}")
    return rows.unionByName(redelivered).unionByName(early)


def _run_in_two_steps(spark, folder, job, n_parts):
    """Streams the first part, stops, then restarts from the checkpoint."""
    for files in (1, n_parts):
        stream = (spark.readStream.schema(schemas.WAGE_ROWS).option("maxFilesPerTrigger", 1)
                  .parquet(f"{folder}/input/part=[0-{files - 1}]"))
        job.run(stream, f"{folder}/checkpoint")


def test_ingest_and_incremental_panel_survive_a_restart(spark, small):
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    everything = _delivery_files(spark, small, folder)
    cells = read_table(spark, small, "sheet_cells")

    panel_job = deliveries.IncrementalWagePanel(spark, f"{folder}/tables", cells)
    _run_in_two_steps(spark, folder, panel_job, 3)

    latest = everything.join(
        everything.groupBy("path").agg(F.max("ingested_at").alias("ingested_at")), ["path", "ingested_at"],
        "left_semi").dropDuplicates(["path", "sheet_idx", "row"])
    got_rows = panel_job.ingest.table()
    assert got_rows.count() == latest.count()
    assert got_rows.exceptAll(latest.select(*got_rows.columns)).count() == 0
    assert_same_rows(spark_rows(panel_job.table()), spark_rows(wages.wage_panel(everything, cells)))


def test_revision_events_report_the_redelivery(spark, small):
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    everything = _delivery_files(spark, small, folder)
    job = deliveries.RevisionEvents(spark, f"{folder}/tables")
    _run_in_two_steps(spark, folder, job, 3)
    events = sorted(job.table().collect(), key=lambda e: e.ingested_at)
    assert len(events) == 2
    assert all(e.ingested_at > e.previous_at for e in events)
    same_copy, revision = events
    assert same_copy.n_changed == 0
    assert revision.previous_at == same_copy.ingested_at
    late = everything.where((F.col("path") == revision.path) & (F.col("ingested_at") == revision.ingested_at))
    wage_changed = late.where(F.col("a_mean.number").isNotNull()).select("sheet_idx", "row").distinct().count()
    assert revision.n_rows == late.select("sheet_idx", "row").distinct().count()
    assert revision.n_changed == wage_changed + 1
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW wage_rows AS SELECT * FROM read_parquet('{folder}/input/*/*.parquet')")
    assert_same_rows(spark_rows(job.table()), duck_rows(con, REVISION_EVENTS_SQL))


def test_latest_responses_upsert(spark, small):
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    resp = read_table(spark, small, "api_responses")
    for i, part in enumerate([resp.where(F.col("response_id") % 2 == 0), resp.where(F.col("response_id") % 2 == 1)]):
        part.coalesce(1).write.parquet(f"{folder}/input/part={i}")
    job = stream_responses.FactorTables(spark, f"{folder}/tables")
    for files in (1, 2):
        stream = (spark.readStream.schema(schemas.API_RESPONSES).option("maxFilesPerTrigger", 1)
                  .parquet(f"{folder}/input/part=[0-{files - 1}]"))
        job.run(stream, f"{folder}/checkpoint")
    want = chosen_response_ids(resp).select("source", "request", "response_id")
    got = job.latest.table().select("source", "request", "response_id")
    assert spark_rows(got) == spark_rows(want)
    assert_same_rows(spark_rows(job.multiplier.read()),
                     spark_rows(factors.compensation_multiplier(factors.chosen_series_observations(resp))))
    assert_same_rows(spark_rows(job.use.read()), spark_rows(factors.use_table_ratios(factors.chosen_records(resp, "use_table"))))
    assert_same_rows(spark_rows(job.inputs.read()),
                     spark_rows(factors.input_cost_ratios(factors.account_measures(factors.chosen_records(resp, "accounts")))))


def test_keyed_log_replaces_removes_and_survives_a_replay(spark, tmp_path):
    rows = lambda *values: spark.createDataFrame(list(values), "key string, n int")
    log = KeyedLog(spark, str(tmp_path / "log"), rows(("a", 1)).schema, ["key"])
    assert log.read().count() == 0
    log.replace(rows(("a", 1), ("a", 2), ("b", 3)), rows(("a", 0), ("b", 0)), 0)
    for _ in range(2):  # the second time as after a stop
        log.replace(rows(("a", 7)), rows(("a", 0), ("b", 0), ("c", 0)), 1)
    assert [tuple(r) for r in log.read().collect()] == [("a", 7)]
    log.replace(rows(("c", 5)), rows(("c", 0)), 2)
    assert sorted(tuple(r) for r in KeyedLog(spark, str(tmp_path / "log"), log.schema, ["key"]).read().collect()) == [("a", 7), ("c", 5)]


def test_a_micro_batch_never_moves_columns_that_the_panel_does_not_use(spark, small, tmp_path, monkeypatch):
    plans = []
    job = deliveries.IncrementalWagePanel(spark, str(tmp_path / "tables"), read_table(spark, small, "sheet_cells"))
    monkeypatch.setattr(job.panel, "replace", lambda rows, touched, batch_id: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    job.merge(read_table(spark, small, "wage_rows"), 0)
    assert "a_mean" in plans[0] and "a_median" not in plans[0]


def test_only_repeated_rows_move_to_find_the_latest_deliveries(spark, small):
    """Rows that come twice, also with another value in the same place, are made up for the test."""
    rows = read_table(spark, small, "wage_rows")
    some = rows.where("row % 50 = 3")
    everything = rows.unionByName(some).unionByName(some.withColumn("occ_title", F.lit("another title")))
    latest = everything.groupBy("path").agg(F.max("ingested_at").alias("ingested_at"))
    want = everything.join(latest, ["path", "ingested_at"], "left_semi").select(*rows.columns).distinct()
    got = deliveries.latest_deliveries(everything)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    plan = deliveries.latest_deliveries(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "LeftAnti" in plan


def test_a_divided_log_leaves_the_session_as_it_was(spark, tmp_path):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "name string, year int")
    log = Log(spark, str(tmp_path / "log"), rows.schema, "year")
    log.append(rows)
    assert sorted(r.name for r in log.read().collect()) == ["a", "b", "c"] and spark.conf.get(key) == before
