"""DuckDB statements of what some queries return, over the raw tables
registered as views under their own names. Each statement is defined beside
its query's code; this module gathers them for tests."""

from laborcost.operators.costs import (
    COMPARE_COST_METHODS_SQL, COST_AGGREGATE_METHOD_SQL, COST_SECTOR_METHOD_SQL, COST_YEAR_OVER_YEAR_SQL,
    OCCUPATION_COST_RANKING_SQL, METHOD_B_COVERAGE_SQL, SECTOR_COST_BREAKDOWN_SQL, AREA_COST_SPREAD_SQL,
    COST_SECTOR_METHOD_REMAPPED_SQL, COST_BY_AREA_SQL, MULTIPLIER_GROUP_CHOICE_SQL, SECTOR_FACTOR_SENSITIVITY_SQL,
)
from laborcost.operators.factors import (
    COMPENSATION_MULTIPLIER_SQL, INDUSTRY_CROSSWALK_SQL, INPUT_COST_RATIOS_SQL, LABOR_COST_FACTORS_SQL,
    USE_TABLE_RATIOS_SQL,
)
from laborcost.operators.headcounts import UNUSABLE_HEADCOUNT_SQL
from laborcost.operators.wages import (
    CURRENT_ROWS_SQL, OCCUPATION_CODE_SET_SQL, WAGE_OBSERVATIONS_SQL, WAGE_PANEL_BY_AREA_SQL, WAGE_PANEL_SQL,
)
from laborcost.operators.reports import (
    ANNUAL_MEAN_WAGE_SQL, DELIVERY_REPORT_SQL, GLOBAL_WEIGHTED_MEAN_SQL, INDUSTRY_CODE_COLLISIONS_SQL,
    NEGATIVE_TAX_ROWS_SQL, REPEATED_OBSERVATION_COUNTS_SQL, SERIES_ANNUAL_MEANS_SQL,
    SHARED_CODES_ACROSS_TARGETS_SQL, SUPPRESSION_RATES_SQL, UNMATCHED_SECTORS_SQL,
    CODE_SET_COVERAGE_SQL, SECTOR_HEADCOUNT_SHARES_SQL, SERIES_YEAR_COVERAGE_SQL, USE_RATIOS_ALL_INDUSTRIES_SQL,
    ACCOUNTS_LABEL_COUNTS_SQL, LATEST_RESPONSES_UPSERT_SQL, OCCUPATION_CODE_CLOSURE_SQL, RELEASE_FACTOR_DRIFT_SQL,
    UNMAPPED_OCCUPATION_CODES_SQL, UNMATCHED_INDUSTRIES_SQL, ACCOUNTS_FILL_REPORT_SQL, INGEST_WAGE_ROWS_STREAM_SQL,
    QUARANTINE_WAGE_ROWS_SQL, ANNUAL_PERIOD_CHECK_SQL, RESPONSE_SHAPE_CHECK_SQL, VALIDATE_WORKBOOK_LAYOUT_SQL,
    WORKBOOK_SUPPRESSION_REPORT_SQL,
)
from laborcost.plans.revisions import ESTIMATE_REVISIONS_SQL
from laborcost.sources.responses import (
    PAYLOAD_STATUS_CHECK_SQL, RECORD_PAYLOAD_SCAN_SQL, SERIES_PAYLOAD_SCAN_SQL,
)
from laborcost.sources.sheets import (
    COMPONENT_PANEL_SQL, LEGACY_CROSSWALK_TABLE_SQL, SHEET_INDEX_LOOKUP_SQL, SHEET_RANGE_TABLE_SQL,
)
from laborcost.sources.survey_files import FILE_SET_SCAN_SQL
from laborcost.streaming.deliveries import REVISION_EVENTS_SQL

# Query name -> statement, for every query that has one.
BY_QUERY = {
    "estimate_revisions": ESTIMATE_REVISIONS_SQL,
    "unusable_headcount": UNUSABLE_HEADCOUNT_SQL,
    "file_set_scan": FILE_SET_SCAN_SQL,
    "wage_observations": WAGE_OBSERVATIONS_SQL,
    "sheet_range_table": SHEET_RANGE_TABLE_SQL,
    "legacy_crosswalk_table": LEGACY_CROSSWALK_TABLE_SQL,
    "occupation_code_set": OCCUPATION_CODE_SET_SQL,
    "wage_panel": WAGE_PANEL_SQL,
    "industry_crosswalk": INDUSTRY_CROSSWALK_SQL,
    "payload_status_check": PAYLOAD_STATUS_CHECK_SQL,
    "series_payload_scan": SERIES_PAYLOAD_SCAN_SQL,
    "record_payload_scan": RECORD_PAYLOAD_SCAN_SQL,
    "compensation_multiplier": COMPENSATION_MULTIPLIER_SQL,
    "use_table_ratios": USE_TABLE_RATIOS_SQL,
    "input_cost_ratios": INPUT_COST_RATIOS_SQL,
    "labor_cost_factors": LABOR_COST_FACTORS_SQL,
    "cost_aggregate_method": COST_AGGREGATE_METHOD_SQL,
    "cost_sector_method": COST_SECTOR_METHOD_SQL,
    "compare_cost_methods": COMPARE_COST_METHODS_SQL,
    "delivery_report": DELIVERY_REPORT_SQL,
    "repeated_observation_counts": REPEATED_OBSERVATION_COUNTS_SQL,
    "suppression_rates": SUPPRESSION_RATES_SQL,
    "global_weighted_mean": GLOBAL_WEIGHTED_MEAN_SQL,
    "annual_mean_wage": ANNUAL_MEAN_WAGE_SQL,
    "industry_code_collisions": INDUSTRY_CODE_COLLISIONS_SQL,
    "shared_codes_across_targets": SHARED_CODES_ACROSS_TARGETS_SQL,
    "series_annual_means": SERIES_ANNUAL_MEANS_SQL,
    "negative_tax_rows": NEGATIVE_TAX_ROWS_SQL,
    "unmatched_sectors": UNMATCHED_SECTORS_SQL,
    "use_ratios_all_industries": USE_RATIOS_ALL_INDUSTRIES_SQL,
    "series_year_coverage": SERIES_YEAR_COVERAGE_SQL,
    "sector_headcount_shares": SECTOR_HEADCOUNT_SHARES_SQL,
    "code_set_coverage": CODE_SET_COVERAGE_SQL,
    "cost_year_over_year": COST_YEAR_OVER_YEAR_SQL,
    "occupation_cost_ranking": OCCUPATION_COST_RANKING_SQL,
    "wage_panel_by_area": WAGE_PANEL_BY_AREA_SQL,
    "method_b_coverage": METHOD_B_COVERAGE_SQL,
    "sector_cost_breakdown": SECTOR_COST_BREAKDOWN_SQL,
    "sheet_index_lookup": SHEET_INDEX_LOOKUP_SQL,
    "component_panel": COMPONENT_PANEL_SQL,
    "unmatched_industries": UNMATCHED_INDUSTRIES_SQL,
    "release_factor_drift": RELEASE_FACTOR_DRIFT_SQL,
    "unmapped_occupation_codes": UNMAPPED_OCCUPATION_CODES_SQL,
    "accounts_label_counts": ACCOUNTS_LABEL_COUNTS_SQL,
    "occupation_code_closure": OCCUPATION_CODE_CLOSURE_SQL,
    "cost_sector_method_remapped": COST_SECTOR_METHOD_REMAPPED_SQL,
    "area_cost_spread": AREA_COST_SPREAD_SQL,
    "accounts_fill_report": ACCOUNTS_FILL_REPORT_SQL,
    "cost_by_area": COST_BY_AREA_SQL,
    "annual_period_check": ANNUAL_PERIOD_CHECK_SQL,
    "response_shape_check": RESPONSE_SHAPE_CHECK_SQL,
    "validate_workbook_layout": VALIDATE_WORKBOOK_LAYOUT_SQL,
    "workbook_suppression_report": WORKBOOK_SUPPRESSION_REPORT_SQL,
    "sector_factor_sensitivity": SECTOR_FACTOR_SENSITIVITY_SQL,
    "multiplier_group_choice": MULTIPLIER_GROUP_CHOICE_SQL,
}

# Whole jobs, round trips and streamed tables end equal to the table they build.
BUILT_TABLES = {
    "build_wage_panel": WAGE_PANEL_SQL,
    "build_compensation_multiplier": COMPENSATION_MULTIPLIER_SQL,
    "build_use_ratios": USE_TABLE_RATIOS_SQL,
    "build_labor_factors": LABOR_COST_FACTORS_SQL,
    "build_input_ratios": INPUT_COST_RATIOS_SQL,
    "estimate_person_month_cost": COMPARE_COST_METHODS_SQL,
    "csv_sink": COMPARE_COST_METHODS_SQL,
    "csv_scan": "SELECT Key, \"Desc\", ordinal FROM industry_labels",
    "wage_panel_incremental": WAGE_PANEL_SQL,
    "factor_tables_upsert": COMPENSATION_MULTIPLIER_SQL,
    "latest_responses_upsert": LATEST_RESPONSES_UPSERT_SQL,
    "quarantine_wage_rows": QUARANTINE_WAGE_ROWS_SQL,
    "ingest_wage_rows_stream": INGEST_WAGE_ROWS_STREAM_SQL,
    "revision_events_stream": REVISION_EVENTS_SQL,
}

__all__ = [
    "BY_QUERY", "CURRENT_ROWS_SQL", "COMPARE_COST_METHODS_SQL", "COMPENSATION_MULTIPLIER_SQL",
    "COST_AGGREGATE_METHOD_SQL", "COST_SECTOR_METHOD_SQL", "FILE_SET_SCAN_SQL", "INDUSTRY_CROSSWALK_SQL",
    "INPUT_COST_RATIOS_SQL", "LABOR_COST_FACTORS_SQL", "LEGACY_CROSSWALK_TABLE_SQL", "OCCUPATION_CODE_SET_SQL",
    "PAYLOAD_STATUS_CHECK_SQL", "RECORD_PAYLOAD_SCAN_SQL", "SERIES_PAYLOAD_SCAN_SQL", "SHEET_RANGE_TABLE_SQL",
    "USE_TABLE_RATIOS_SQL", "WAGE_OBSERVATIONS_SQL", "WAGE_PANEL_SQL", "ANNUAL_MEAN_WAGE_SQL",
    "DELIVERY_REPORT_SQL", "GLOBAL_WEIGHTED_MEAN_SQL", "INDUSTRY_CODE_COLLISIONS_SQL", "NEGATIVE_TAX_ROWS_SQL",
    "REPEATED_OBSERVATION_COUNTS_SQL", "SERIES_ANNUAL_MEANS_SQL", "SHARED_CODES_ACROSS_TARGETS_SQL",
    "SUPPRESSION_RATES_SQL", "UNMATCHED_SECTORS_SQL", "BUILT_TABLES", "CODE_SET_COVERAGE_SQL",
    "COST_YEAR_OVER_YEAR_SQL", "OCCUPATION_COST_RANKING_SQL", "SECTOR_HEADCOUNT_SHARES_SQL",
    "SERIES_YEAR_COVERAGE_SQL", "USE_RATIOS_ALL_INDUSTRIES_SQL", "ACCOUNTS_LABEL_COUNTS_SQL",
    "COMPONENT_PANEL_SQL", "LATEST_RESPONSES_UPSERT_SQL", "METHOD_B_COVERAGE_SQL", "OCCUPATION_CODE_CLOSURE_SQL",
    "RELEASE_FACTOR_DRIFT_SQL", "SECTOR_COST_BREAKDOWN_SQL", "SHEET_INDEX_LOOKUP_SQL", "UNMAPPED_OCCUPATION_CODES_SQL",
    "UNMATCHED_INDUSTRIES_SQL", "WAGE_PANEL_BY_AREA_SQL", "ACCOUNTS_FILL_REPORT_SQL", "AREA_COST_SPREAD_SQL",
    "COST_SECTOR_METHOD_REMAPPED_SQL", "INGEST_WAGE_ROWS_STREAM_SQL", "QUARANTINE_WAGE_ROWS_SQL",
    "ANNUAL_PERIOD_CHECK_SQL", "COST_BY_AREA_SQL", "RESPONSE_SHAPE_CHECK_SQL", "VALIDATE_WORKBOOK_LAYOUT_SQL",
    "WORKBOOK_SUPPRESSION_REPORT_SQL", "REVISION_EVENTS_SQL",
    "MULTIPLIER_GROUP_CHOICE_SQL", "SECTOR_FACTOR_SENSITIVITY_SQL",
]
