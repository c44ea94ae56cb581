"""Estimates that rest on two versions of the inputs, and people lost to suppressed
cells. Redeliveries, refetched responses and the blocks of people are made up for the tests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from laborcost.operators import headcounts
from laborcost.plans import revisions
from laborcost.plans.estimate import Estimate
from laborcost.sources import survey_files
from laborcost.sources.storage import saved
from laborcost.sources.tables import Inputs, read_table


def _only(inputs: Inputs) -> Inputs:
    """One delivery of every file and one success of every request."""
    rows, responses = inputs.wage_rows, inputs.api_responses.where("status = 200")
    latest = rows.groupBy("path").agg(F.max("ingested_at").alias("ingested_at"))
    newest = responses.groupBy("source", "request").agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    return replace(inputs, wage_rows=rows.join(latest, ["path", "ingested_at"], "left_semi"),
                   api_responses=responses.join(newest, "response_id", "left_semi"))


def test_versions_are_equal_without_redeliveries(spark, small):
    found = saved(revisions.estimate_revisions(_only(Inputs.load(spark, small))), "test")
    assert found.count() > 0
    assert found.where("not (first_car <=> latest_car and first_jbsc <=> latest_jbsc)").count() == 0


def test_revisions_compare_the_first_and_the_latest_version(spark, small):
    once = _only(Inputs.load(spark, small))
    days = lambda column, n: F.col(column) + F.expr(f"INTERVAL {n} DAYS")
    raised = lambda factor: F.struct(F.floor(F.col("a_mean.number") * factor).alias("number"), F.col("a_mean.text").alias("text"))
    survey_2012 = once.wage_rows.where(F.col("path").startswith("oesm12in4/"))
    between = survey_2012.withColumn("ingested_at", days("ingested_at", 10)).withColumn("a_mean", raised(9))
    late = survey_2012.withColumn("ingested_at", days("ingested_at", 20)).withColumn("a_mean", raised(2))
    old = once.api_responses.where("source = 'use_table'").withColumn("fetched_at", days("fetched_at", -5)).withColumn("response_id", -F.col("response_id") - 1)
    old = old.withColumn("body", F.regexp_replace("body", r'("DataValue": ?")([0-9]+)"', '$11$2"'))
    failed = once.api_responses.withColumn("fetched_at", days("fetched_at", -9)).withColumn("response_id", -F.col("response_id") - 1_000_000).withColumn("status", F.lit(500))
    inputs = replace(once, wage_rows=once.wage_rows.unionByName(between).unionByName(late),
                     api_responses=once.api_responses.unionByName(old).unionByName(failed))
    found = saved(revisions.estimate_revisions(inputs), "test")

    kept = once.api_responses.where("source != 'use_table'")
    first = Estimate(replace(once, api_responses=kept.unionByName(old))).compared
    latest = Estimate(replace(once, wage_rows=once.wage_rows.where(~F.col("path").startswith("oesm12in4/")).unionByName(late))).compared
    for name, want in (("first", first), ("latest", latest)):
        got = found.select("target", "year", F.col(f"{name}_car").alias("car"), F.col(f"{name}_jbsc").alias("jbsc"))
        assert_same_rows(spark_rows(got), spark_rows(want))
    changed = found.groupBy("year").agg(F.max(F.expr("latest_jbsc != first_jbsc")).alias("moved")).where("moved").collect()
    assert {r.year for r in changed} == {2012}


def test_unusable_headcount_of_small_blocks(spark):
    columns = "area string, year int, occ_code string, occ_title string, naics string, tot_emp long, a_mean long"
    total = ("00-0000", "All")
    rows = [
        # 100 people, of whom 30 and 20 can be counted: one wage is suppressed, group rows don't count.
        ("A", 2010, *total, "11", 100, 9), ("A", 2010, "15-0000", "Group", "11", 90, 9), ("A", 2010, "15-1111", "X", "11", 30, 9),
        ("A", 2010, "15-1112", "Y", "11", 40, None), ("A", 2010, "15-1113", "Z", "11", 20, 9),
        # Two totals add up; nobody can be counted.
        ("B", 2010, *total, "11", 10, 9), ("B", 2010, *total, "11", 5, 8),
        # One of two totals is suppressed, and no total at all: both unknown.
        ("C", 2010, *total, "11", 10, 9), ("C", 2010, *total, "11", None, 9), ("C", 2010, "15-1111", "X", "11", 7, 9),
        ("D", 2010, "15-1111", "X", "11", 7, 9),
        # More people in single occupations than in the total.
        ("A", 2011, *total, "11", 10, 9), ("A", 2011, "15-1111", "X", "11", 12, 9),
        # Without a sector nobody can be counted; a total of nobody has no share.
        ("A", 2011, *total, None, 4, 9), ("A", 2011, "15-1111", "X", None, 4, 9), ("A", 2011, *total, "22", 0, 9),
    ]
    found = headcounts.unusable_headcount(spark.createDataFrame(rows, columns)).collect()
    assert {tuple(r) for r in found} == {(2010, "11", 4, 2, 115, 50, 65 / 115), (2011, "11", 1, 0, 10, 12, -0.2), (2011, None, 1, 0, 4, 0, 1.0), (2011, "22", 1, 0, 0, 0, None)}


def test_a_row_of_a_files_only_delivery_is_kept_once_for_both_versions(spark, small):
    rows = read_table(spark, small, "wage_rows").limit(200).localCheckpoint()
    both = survey_files.first_and_latest_survey_rows(rows)
    assert both.count() == survey_files.current_survey_rows(rows).count() > 0
    assert both.where("not first or not latest").isEmpty()
