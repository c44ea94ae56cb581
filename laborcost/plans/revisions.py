"""How far later deliveries of the inputs moved the published estimate.

Every input that arrives more than once has a first and a latest version. Both are
taken in one pass: survey rows and response records carry the ``version`` they belong
to, and every later step keeps the versions apart as it keeps years apart. Crosswalks,
industry labels and the value-added workbook have one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost import schemas
from laborcost.operators import costs, factors, wages
from laborcost.operators.costs import COMPARE_COST_METHODS_SQL
from laborcost.sources import responses
from laborcost.sources.storage import saved
from laborcost.sources.survey_files import first_and_latest_survey_rows
from laborcost.sources.tables import Inputs

VERSIONS = ("first", "latest")
_BY = ("version",)
_KEYS = ["version", "target", "year"]


def _records_by_version(api_responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Series observations and data records of the first and latest responses, each with its ``version``."""
    responses.assert_requests_succeeded(api_responses)
    ids = saved(responses.first_and_latest_response_ids(api_responses), "revisions")
    chosen = api_responses.join(ids.select("response_id"), "response_id", "left_semi")
    return tuple(scan(chosen).join(ids, "response_id") for scan in (responses.series_payload_scan, responses.record_payload_scan))


def estimate_revisions(inputs: Inputs, group: str = schemas.HEADLINE_GROUP, industry: str = schemas.USE_TABLE_INDUSTRY,
                       workbook: str = schemas.CURRENT_WORKBOOK) -> DataFrame:
    """Both monthly costs per target and year, as first published and as they stand:
    ``target, year, first_car, latest_car, first_jbsc, latest_jbsc``.

    The first version takes every survey file's earliest delivery and every request's
    earliest success. Deliveries in between count in neither. A target and year that
    one version lacks has nulls there. Input that one version cannot use fails the job.
    """
    panel = saved(wages.panel_of_rows(first_and_latest_survey_rows(inputs.wage_rows), inputs.sheet_cells, versions=VERSIONS), "revisions")
    series, records = _records_by_version(inputs.api_responses)
    of = lambda source: records.where(F.col("source") == source)
    multiplier = factors.multiplier_for_group(factors.compensation_multiplier(series, by=_BY), group)
    use_ratios = factors.use_table_ratios(of("use_table"), industry, _BY)
    input_ratios = factors.input_cost_ratios(factors.account_measures(of("accounts"), _BY), _BY)
    labor_factors = factors.labor_factors_from_cells(inputs.sheet_cells, inputs.industry_labels).where(F.col("path") == workbook)

    a = costs.cost_aggregate_method(wages.annual_mean_wage(panel, _KEYS), multiplier, use_ratios, _KEYS)
    b = costs.cost_sector_method(panel, labor_factors, input_ratios, _KEYS)
    both = costs.compare_cost_methods(a, b, _KEYS)
    return both.groupBy("target", "year").agg(*(F.max(F.when(F.col("version") == v, F.col(method))).alias(f"{v}_{method}")
                                                for method in ("car", "jbsc") for v in VERSIONS))


ESTIMATE_REVISIONS_SQL = f"""
WITH latest AS ({COMPARE_COST_METHODS_SQL}),
first AS (
  WITH wage_rows AS (
    SELECT w.* FROM main.wage_rows w
    JOIN (SELECT path, min(ingested_at) AS ingested_at FROM main.wage_rows GROUP BY path) USING (path, ingested_at)
  ), api_responses AS (
    SELECT * FROM main.api_responses
    QUALIFY row_number() OVER (PARTITION BY source, request ORDER BY status <> 200, fetched_at, response_id) = 1
  )
  SELECT * FROM ({COMPARE_COST_METHODS_SQL})
)
SELECT target, year, first.car AS first_car, latest.car AS latest_car, first.jbsc AS first_jbsc, latest.jbsc AS latest_jbsc
FROM first FULL JOIN latest USING (target, year)
"""
