"""Laws the estimate must obey whatever the data: results ignore partitioning,
scaling every wage scales both costs, area panels roll up to the national one,
and shares add to one."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from laborcost.operators import costs, reports, wages
from laborcost.plans.estimate import Estimate
from laborcost.sources.tables import Inputs


def _scaled(inputs: Inputs, k: int) -> Inputs:
    text = F.col("a_mean.text")
    scaled_text = F.when(text.rlike("^[0-9]{2,}$"), (text.cast("long") * k).cast("string")).otherwise(text)
    rows = inputs.wage_rows.withColumn(
        "a_mean", F.struct((F.col("a_mean.number") * k).alias("number"), scaled_text.alias("text")))
    return Inputs(rows, inputs.sheet_cells, inputs.api_responses, inputs.industry_labels)


def test_scaling_wages_scales_both_methods(spark, small):
    base = Estimate(Inputs.load(spark, small))
    scaled = Estimate(_scaled(base.inputs, 3))
    a0 = {(r.target, r.year): r.car for r in base.method_a.collect()}
    a3 = {(r.target, r.year): r.car for r in scaled.method_a.collect()}
    b0 = {(r.target, r.year): r.jbsc for r in base.method_b.collect()}
    b3 = {(r.target, r.year): r.jbsc for r in scaled.method_b.collect()}
    assert a0.keys() == a3.keys() and b0.keys() == b3.keys() and a0
    for k, v in a0.items():
        assert v is None or math.isclose(a3[k], 3 * v, rel_tol=1e-9)
    for k, v in b0.items():
        assert v is None or math.isclose(b3[k], 3 * v, rel_tol=1e-9)


def test_results_ignore_partitioning(spark, small):
    inputs = Inputs.load(spark, small)
    shuffled = Inputs(inputs.wage_rows.repartition(7), inputs.sheet_cells.repartition(5),
                      inputs.api_responses, inputs.industry_labels.repartition(3))
    assert spark_rows(Estimate(inputs).compared) == spark_rows(Estimate(shuffled).compared)


def test_area_panels_roll_up_to_the_national_panel(spark, small):
    e = Estimate(Inputs.load(spark, small))
    rolled = (e.panel_detail_by_area.groupBy("target", "year", "naics")
              .agg(F.sum("tot_emp").alias("tot_emp"),
                   (F.sum(F.col("tot_emp") * F.col("a_mean")) / F.sum("tot_emp")).alias("a_mean")))
    national = e.panel_detail.select("target", "year", "naics", "tot_emp", "a_mean")
    assert_same_rows(spark_rows(rolled), spark_rows(national), rel=1e-9)


def test_shares_add_to_one(spark, small):
    e = Estimate(Inputs.load(spark, small))
    for df in (reports.sector_headcount_shares(e.panel_detail),
               costs.sector_cost_breakdown(e.panel_detail, e.labor_factors, e.input_ratios)):
        sums = df.groupBy("target", "year").agg(F.sum("share").alias("s")).where(F.col("s").isNotNull())
        assert sums.count() > 0
        assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums.collect())


def test_annual_mean_equals_the_direct_weighted_mean(spark, small):
    e = Estimate(Inputs.load(spark, small))
    obs = wages.wage_observations(e.inputs.wage_rows)
    codes = wages.code_set_from_cells(e.inputs.sheet_cells)
    direct = (wages.complete_target_observations(obs, codes).groupBy("target", "year")
              .agg(F.sum("tot_emp").alias("tot_emp"),
                   (F.sum(F.col("tot_emp") * F.col("a_mean")) / F.sum("tot_emp")).alias("mean_wage")))
    assert_same_rows(spark_rows(e.annual), spark_rows(direct))


def test_release_sensitivity_matches_the_current_release(spark, small):
    e = Estimate(Inputs.load(spark, small))
    by_release = costs.cost_sector_method(e.panel_detail, e.labor_factors_all, e.input_ratios, ["path", "target", "year"])
    releases = {r.path for r in by_release.select("path").distinct().collect()}
    assert e.workbook in releases and len(releases) >= 1
    current = by_release.where(F.col("path") == e.workbook).drop("path")
    assert_same_rows(spark_rows(current), spark_rows(e.method_b))


def test_group_choice_matches_the_headline_group(spark, small):
    e = Estimate(Inputs.load(spark, small))
    by_group = costs.cost_aggregate_method(e.annual, e.multiplier_all, e.use_ratios, ["group", "target", "year"])
    headline = by_group.where(F.col("group") == e.group).drop("group")
    assert_same_rows(spark_rows(headline), spark_rows(e.method_a))
