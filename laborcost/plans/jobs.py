"""Whole jobs: read the raw inputs, run the steps, write the tables.

Each job writes its table (Parquet, replaced on every run) and returns the
table read back, so that later steps start from the written data instead of
recomputing the plan. The estimate runs the five build jobs, then costs every
target occupation from the written factor tables in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborcost import schemas
from laborcost.operators import costs, factors, wages
from laborcost.sources import storage, survey_books
from laborcost.sources.tables import Inputs

WAGE_PANEL = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("naics", T.StringType()), T.StructField("tot_emp", T.LongType()),
    T.StructField("a_mean", T.DoubleType()),
])
RESULT = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("car", T.LongType()), T.StructField("jbsc", T.LongType()),
])


def _asc(cols: list[str]) -> list:
    return [F.col(c).asc_nulls_last() for c in cols]


def _written(spark: SparkSession, df: DataFrame, path: str, order: list[str]) -> DataFrame:
    storage.write_table(df, path, _asc(order))
    return storage.read_table(spark, path, df.schema)


def build_observations(spark: SparkSession, archives: str, out: str) -> DataFrame:
    """Yearly archives of survey workbooks under ``archives`` to survey rows and wage observations, both written below ``out``."""
    cells = storage.saved(survey_books.survey_cells(spark, archives), "survey-cells")
    storage.write_table(survey_books.survey_rows(cells), f"{out}/wage_rows")
    rows = storage.read_table(spark, f"{out}/wage_rows", schemas.WAGE_ROWS)
    return _written(spark, wages.wage_observations(rows), f"{out}/wage_observations", wages.OBSERVATION_COLUMNS)


def build_wage_panel(spark: SparkSession, inputs: Inputs, out: str) -> DataFrame:
    """Survey rows and crosswalk workbooks to the wage panel of every target,
    written sorted by all columns ascending, nulls last."""
    panel = wages.wage_panel(inputs.wage_rows, inputs.sheet_cells)
    return _written(spark, panel, out, ["target", "year", "naics", "tot_emp", "a_mean"])


def build_compensation_multiplier(spark: SparkSession, inputs: Inputs, out: str) -> DataFrame:
    """Saved series responses to the multiplier table; fails unless every series
    request has a successful response."""
    obs = factors.chosen_series_observations(inputs.api_responses)
    return _written(spark, factors.compensation_multiplier(obs), out, ["group", "year"])


def build_use_ratios(spark: SparkSession, inputs: Inputs, out: str,
                     industry: str = schemas.USE_TABLE_INDUSTRY) -> DataFrame:
    """Saved use-table response to the per-year ratios of one industry column."""
    rec = factors.chosen_records(inputs.api_responses, "use_table")
    return _written(spark, factors.use_table_ratios(rec, industry), out, ["year"])


def build_labor_factors(spark: SparkSession, inputs: Inputs, out: str) -> DataFrame:
    """Value-added workbook cells and industry labels to labor cost factors."""
    lf = factors.labor_factors_from_cells(inputs.sheet_cells, inputs.industry_labels)
    return _written(spark, lf, out, ["path", "year", "naics", "l_w"])


def build_input_ratios(spark: SparkSession, inputs: Inputs, out: str) -> DataFrame:
    """Saved industry-account responses to input cost ratios per key and year."""
    rec = factors.chosen_records(inputs.api_responses, "accounts")
    ratios = factors.input_cost_ratios(factors.account_measures(rec))
    return _written(spark, ratios, out, ["year", "naics"])


@dataclass(frozen=True)
class EstimateResult:
    result: DataFrame
    unmatched: DataFrame
    folder: str


def estimate_person_month_cost(spark: SparkSession, inputs: Inputs, out: str,
                               group: str = schemas.HEADLINE_GROUP,
                               industry: str = schemas.USE_TABLE_INDUSTRY,
                               workbook: str = schemas.CURRENT_WORKBOOK) -> EstimateResult:
    """Runs the five build jobs into ``out``, costs every target by both methods,
    writes the sectors the sector method loses and the rounded result (one CSV
    file with a header), and returns the result read back."""
    panel = wages.wage_panel_detail(inputs.wage_rows, inputs.sheet_cells)
    detail = _written(spark, panel, f"{out}/wage_panel", ["target", "year", "naics", "tot_emp", "a_mean"])
    mult = build_compensation_multiplier(spark, inputs, f"{out}/compensation_multiplier")
    use = build_use_ratios(spark, inputs, f"{out}/use_ratios", industry)
    lf = build_labor_factors(spark, inputs, f"{out}/labor_factors")
    ir = build_input_ratios(spark, inputs, f"{out}/input_ratios")

    annual = wages.annual_mean_wage(detail)
    factors_current = lf.where(F.col("path") == workbook)
    a = costs.cost_aggregate_method(annual, factors.multiplier_for_group(mult, group), use)
    b = costs.cost_sector_method(detail, factors_current, ir)
    unmatched = costs.unmatched_sectors(detail, factors_current, ir)
    storage.write_table(unmatched, f"{out}/unmatched_sectors", _asc(["target", "year", "naics"]))
    result = costs.compare_cost_methods(a, b).orderBy(*_asc(["target", "year"]))
    storage.write_csv(result, f"{out}/person_month_cost", single_file=True)
    return EstimateResult(storage.read_csv(spark, f"{out}/person_month_cost", RESULT),
                          storage.read_table(spark, f"{out}/unmatched_sectors"), out)
