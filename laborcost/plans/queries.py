"""Named queries: each takes a Spark session and the folder holding the raw
tables (``wage_rows``, ``sheet_cells``, ``api_responses``, ``industry_labels``
as Parquet) and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborcost import schemas
from laborcost.operators import closure, costs, factors, headcounts, reports, wages
from laborcost.plans import jobs, revisions
from laborcost.plans.estimate import Estimate
from laborcost.sources import responses, sheets, storage, survey_files
from laborcost.sources.tables import Inputs
from laborcost.streaming import deliveries
from laborcost.streaming import responses as stream_responses


def _estimate(spark: SparkSession, base: str) -> Estimate:
    return Estimate(Inputs.load(spark, base))


def _inputs(spark: SparkSession, base: str) -> Inputs:
    return Inputs.load(spark, base)


# survey files and wages

def file_set_scan(spark: SparkSession, base: str) -> DataFrame:
    return survey_files.file_set_scan(_inputs(spark, base).wage_rows)


def wage_observations(spark: SparkSession, base: str) -> DataFrame:
    return wages.wage_observations(_inputs(spark, base).wage_rows)


def sheet_range_table(spark: SparkSession, base: str) -> DataFrame:
    return sheets.hybrid_crosswalk(_inputs(spark, base).sheet_cells)


def legacy_crosswalk_table(spark: SparkSession, base: str) -> DataFrame:
    return sheets.legacy_crosswalk(_inputs(spark, base).sheet_cells)


def occupation_code_set(spark: SparkSession, base: str) -> DataFrame:
    return wages.code_set_from_cells(_inputs(spark, base).sheet_cells)


def wage_panel(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return wages.wage_panel(i.wage_rows, i.sheet_cells)


def wage_panel_by_area(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return wages.wage_panel_by_area(i.wage_rows, i.sheet_cells)


def annual_mean_wage(spark: SparkSession, base: str) -> DataFrame:
    return _estimate(spark, base).annual


def global_weighted_mean(spark: SparkSession, base: str) -> DataFrame:
    return wages.global_weighted_mean(wages.wage_observations(_inputs(spark, base).wage_rows))


def unusable_headcount(spark: SparkSession, base: str) -> DataFrame:
    return headcounts.unusable_headcount(wages.wage_observations(_inputs(spark, base).wage_rows))


# saved responses

def payload_status_check(spark: SparkSession, base: str) -> DataFrame:
    return responses.payload_status_check(_inputs(spark, base).api_responses)


def response_shape_check(spark: SparkSession, base: str) -> DataFrame:
    return responses.response_shape_check(_inputs(spark, base).api_responses)


def series_payload_scan(spark: SparkSession, base: str) -> DataFrame:
    return responses.series_payload_scan(_inputs(spark, base).api_responses)


def record_payload_scan(spark: SparkSession, base: str) -> DataFrame:
    return responses.record_payload_scan(_inputs(spark, base).api_responses)


def compensation_multiplier(spark: SparkSession, base: str) -> DataFrame:
    return _estimate(spark, base).multiplier_all


def use_table_ratios(spark: SparkSession, base: str) -> DataFrame:
    return _estimate(spark, base).use_ratios


def use_ratios_all_industries(spark: SparkSession, base: str) -> DataFrame:
    rec = factors.chosen_records(_inputs(spark, base).api_responses, "use_table")
    return factors.use_ratios_by_industry(rec)


def input_cost_ratios(spark: SparkSession, base: str) -> DataFrame:
    return _estimate(spark, base).input_ratios


def negative_tax_rows(spark: SparkSession, base: str) -> DataFrame:
    return factors.negative_tax_rows(_estimate(spark, base).account_measures)


# workbooks and labels

def sheet_index_lookup(spark: SparkSession, base: str) -> DataFrame:
    return sheets.sheet_index_lookup(_inputs(spark, base).sheet_cells)


def component_panel(spark: SparkSession, base: str) -> DataFrame:
    return sheets.component_panel(_inputs(spark, base).sheet_cells)


def industry_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    return _estimate(spark, base).crosswalk


def labor_cost_factors(spark: SparkSession, base: str) -> DataFrame:
    return _estimate(spark, base).labor_factors_all


# costs

def cost_aggregate_method(spark: SparkSession, base: str) -> DataFrame:
    return _estimate(spark, base).method_a


def cost_sector_method(spark: SparkSession, base: str) -> DataFrame:
    return _estimate(spark, base).method_b


def compare_cost_methods(spark: SparkSession, base: str) -> DataFrame:
    return _estimate(spark, base).compared


def estimate_revisions(spark: SparkSession, base: str) -> DataFrame:
    return revisions.estimate_revisions(_inputs(spark, base))


def sector_cost_breakdown(spark: SparkSession, base: str) -> DataFrame:
    e = _estimate(spark, base)
    return costs.sector_cost_breakdown(e.panel_detail, e.labor_factors, e.input_ratios)


def method_b_coverage(spark: SparkSession, base: str) -> DataFrame:
    e = _estimate(spark, base)
    return costs.method_b_coverage(e.panel_detail, e.labor_factors, e.input_ratios)


def unmatched_sectors(spark: SparkSession, base: str) -> DataFrame:
    e = _estimate(spark, base)
    return costs.unmatched_sectors(e.panel_detail, e.labor_factors, e.input_ratios)


def multiplier_group_choice(spark: SparkSession, base: str) -> DataFrame:
    """The aggregate-method cost under every compensation series group."""
    e = _estimate(spark, base)
    return costs.cost_aggregate_method(e.annual, e.multiplier_all, e.use_ratios, ["group", "target", "year"])


def sector_factor_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """The sector-method cost under each value-added workbook release."""
    e = _estimate(spark, base)
    return costs.cost_sector_method(e.panel_detail, e.labor_factors_all, e.input_ratios, ["path", "target", "year"])


def cost_sector_method_remapped(spark: SparkSession, base: str) -> DataFrame:
    e = _estimate(spark, base)
    remapped = costs.remap_input_ratio_keys(e.input_ratios, e.inputs.industry_labels)
    return costs.cost_sector_method(e.panel_detail, e.labor_factors, remapped)


# whole jobs: each run writes under a new folder of the session's shared folder

def _job(spark: SparkSession, base: str, name: str):
    return _inputs(spark, base), storage.run_folder(spark, name)


def build_wage_panel(spark: SparkSession, base: str) -> DataFrame:
    i, out = _job(spark, base, "build_wage_panel")
    return jobs.build_wage_panel(spark, i, out)


def build_compensation_multiplier(spark: SparkSession, base: str) -> DataFrame:
    i, out = _job(spark, base, "build_compensation_multiplier")
    return jobs.build_compensation_multiplier(spark, i, out)


def build_use_ratios(spark: SparkSession, base: str) -> DataFrame:
    i, out = _job(spark, base, "build_use_ratios")
    return jobs.build_use_ratios(spark, i, out)


def build_labor_factors(spark: SparkSession, base: str) -> DataFrame:
    i, out = _job(spark, base, "build_labor_factors")
    return jobs.build_labor_factors(spark, i, out)


def build_input_ratios(spark: SparkSession, base: str) -> DataFrame:
    i, out = _job(spark, base, "build_input_ratios")
    return jobs.build_input_ratios(spark, i, out)


def estimate_person_month_cost(spark: SparkSession, base: str) -> DataFrame:
    i, out = _job(spark, base, "estimate_person_month_cost")
    return jobs.estimate_person_month_cost(spark, i, out).result


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Industry labels written as one headed CSV file and read back with a declared schema."""
    out = storage.run_folder(spark, "csv_scan")
    storage.write_csv(_inputs(spark, base).industry_labels, out, single_file=True)
    return storage.read_csv(spark, out, schemas.INDUSTRY_LABELS)


def csv_sink(spark: SparkSession, base: str) -> DataFrame:
    """The rounded cost results written twice to one folder; the second write
    replaces the first."""
    out = storage.run_folder(spark, "csv_sink")
    result = storage.saved(_estimate(spark, base).compared, "csv_sink")
    storage.write_csv(result, out)
    storage.write_csv(result, out)
    return storage.read_csv(spark, out, jobs.RESULT)


# reports and diagnostics

def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.delivery_report(_inputs(spark, base).wage_rows)


def repeated_observation_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.repeated_observation_counts(_inputs(spark, base).wage_rows)


def suppression_rates(spark: SparkSession, base: str) -> DataFrame:
    return reports.suppression_rates(_inputs(spark, base).wage_rows)


def quarantine_wage_rows(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined current survey rows, written to a new folder and read back.
    The observations of the other rows are written beside them."""
    quarantined, usable = reports.quarantine_wage_rows(_inputs(spark, base).wage_rows)
    out = storage.run_folder(spark, "quarantine_wage_rows")
    storage.write_table(wages.parse_observations(usable).select(*wages.OBSERVATION_COLUMNS).distinct(), f"{out}-observations")
    storage.write_table(quarantined, out)
    return storage.read_table(spark, out)


def code_set_coverage(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return reports.code_set_coverage(wages.wage_observations(i.wage_rows), wages.code_set_from_cells(i.sheet_cells))


def unmapped_occupation_codes(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return reports.unmapped_occupation_codes(i.wage_rows, i.sheet_cells)


def shared_codes_across_targets(spark: SparkSession, base: str) -> DataFrame:
    return reports.shared_codes_across_targets(wages.code_set_from_cells(_inputs(spark, base).sheet_cells))


def sector_headcount_shares(spark: SparkSession, base: str) -> DataFrame:
    return reports.sector_headcount_shares(_estimate(spark, base).panel_detail)


def cost_year_over_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.cost_year_over_year(_estimate(spark, base).method_a)


def occupation_cost_ranking(spark: SparkSession, base: str) -> DataFrame:
    return reports.occupation_cost_ranking(_estimate(spark, base).method_a)


def area_cost_spread(spark: SparkSession, base: str) -> DataFrame:
    e = _estimate(spark, base)
    car = costs.cost_aggregate_method(e.annual_by_area, e.multiplier, e.use_ratios, ["area", "target", "year"])
    return reports.area_cost_spread(car)


def cost_by_area(spark: SparkSession, base: str) -> DataFrame:
    e = _estimate(spark, base)
    return reports.cost_by_area(e.annual_by_area, e.panel_detail_by_area, e.multiplier, e.use_ratios,
                                e.labor_factors, e.input_ratios)


def accounts_label_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.accounts_label_counts(factors.chosen_records(_inputs(spark, base).api_responses, "accounts"))


def accounts_fill_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.accounts_fill_report(_estimate(spark, base).account_measures)


def series_annual_means(spark: SparkSession, base: str) -> DataFrame:
    return reports.series_annual_means(factors.chosen_series_observations(_inputs(spark, base).api_responses))


def series_year_coverage(spark: SparkSession, base: str) -> DataFrame:
    return reports.series_year_coverage(factors.chosen_series_observations(_inputs(spark, base).api_responses))


def annual_period_check(spark: SparkSession, base: str) -> DataFrame:
    return reports.annual_period_check(factors.chosen_series_observations(_inputs(spark, base).api_responses))


def industry_code_collisions(spark: SparkSession, base: str) -> DataFrame:
    return reports.industry_code_collisions(_inputs(spark, base).industry_labels)


def unmatched_industries(spark: SparkSession, base: str) -> DataFrame:
    i = _inputs(spark, base)
    return reports.unmatched_industries(i.sheet_cells, i.industry_labels)


def release_factor_drift(spark: SparkSession, base: str) -> DataFrame:
    return reports.release_factor_drift(_estimate(spark, base).labor_factors_all)


def workbook_suppression_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.workbook_suppression_report(_inputs(spark, base).sheet_cells)


def validate_workbook_layout(spark: SparkSession, base: str) -> DataFrame:
    return reports.validate_workbook_layout(_inputs(spark, base).sheet_cells)


def occupation_code_closure(spark: SparkSession, base: str) -> DataFrame:
    storage.shared_folder(spark)
    cells = _inputs(spark, base).sheet_cells
    return closure.occupation_code_closure(sheets.hybrid_crosswalk(cells), sheets.legacy_crosswalk(cells))


# streaming jobs: each run streams the table's files into a new folder and
# returns the final table

def _stream_folder(spark: SparkSession, name: str) -> str:
    return storage.run_folder(spark, name)


def _stream_source(base: str, name: str) -> str:
    """A glob naming exactly the table's file: a file stream source reads a
    folder or a glob, not a single file path."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def ingest_wage_rows_stream(spark: SparkSession, base: str) -> DataFrame:
    folder = _stream_folder(spark, "ingest_wage_rows_stream")
    job = deliveries.DeliveryIngest(spark, folder)
    job.run(deliveries.wage_rows_stream(spark, _stream_source(base, "wage_rows")), f"{folder}/_checkpoint")
    return job.table()


def wage_panel_incremental(spark: SparkSession, base: str) -> DataFrame:
    folder = _stream_folder(spark, "wage_panel_incremental")
    job = deliveries.IncrementalWagePanel(spark, folder, _inputs(spark, base).sheet_cells)
    job.run(deliveries.wage_rows_stream(spark, _stream_source(base, "wage_rows")), f"{folder}/_checkpoint")
    return job.table()


def revision_events_stream(spark: SparkSession, base: str) -> DataFrame:
    folder = _stream_folder(spark, "revision_events_stream")
    job = deliveries.RevisionEvents(spark, folder)
    job.run(deliveries.wage_rows_stream(spark, _stream_source(base, "wage_rows")), f"{folder}/_checkpoint")
    return job.table()


def latest_responses_upsert(spark: SparkSession, base: str) -> DataFrame:
    folder = _stream_folder(spark, "latest_responses_upsert")
    job = stream_responses.LatestResponses(spark, folder)
    job.run(stream_responses.responses_stream(spark, _stream_source(base, "api_responses")), f"{folder}/_checkpoint")
    return job.table()


def factor_tables_upsert(spark: SparkSession, base: str) -> DataFrame:
    folder = _stream_folder(spark, "factor_tables_upsert")
    job = stream_responses.FactorTables(spark, folder)
    job.run(stream_responses.responses_stream(spark, _stream_source(base, "api_responses")), f"{folder}/_checkpoint")
    return job.multiplier.read()
