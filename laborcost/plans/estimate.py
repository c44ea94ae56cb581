"""Composition of the steps into the tables the cost estimate needs.

``Estimate`` holds the lazy plans built from one set of raw inputs, so that a
caller can ask for any intermediate table of the estimate without spelling
out its inputs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost import schemas
from laborcost.operators import costs, factors, wages
from laborcost.sources.tables import Inputs


@dataclass
class Estimate:
    """Lazy tables of the cost estimate over one set of inputs."""

    inputs: Inputs
    group: str = schemas.HEADLINE_GROUP
    industry: str = schemas.USE_TABLE_INDUSTRY
    workbook: str = schemas.CURRENT_WORKBOOK

    # wages
    @cached_property
    def panel_detail(self) -> DataFrame:
        return wages.wage_panel_detail(self.inputs.wage_rows, self.inputs.sheet_cells)

    @cached_property
    def panel_detail_by_area(self) -> DataFrame:
        return wages.wage_panel_detail(self.inputs.wage_rows, self.inputs.sheet_cells, by_area=True)

    @cached_property
    def annual(self) -> DataFrame:
        return wages.annual_mean_wage(self.panel_detail)

    @cached_property
    def annual_by_area(self) -> DataFrame:
        return wages.annual_mean_wage(self.panel_detail_by_area, ["area", "target", "year"])

    # factors
    @cached_property
    def multiplier_all(self) -> DataFrame:
        obs = factors.chosen_series_observations(self.inputs.api_responses)
        return factors.compensation_multiplier(obs)

    @cached_property
    def multiplier(self) -> DataFrame:
        return factors.multiplier_for_group(self.multiplier_all, self.group)

    @cached_property
    def use_ratios(self) -> DataFrame:
        rec = factors.chosen_records(self.inputs.api_responses, "use_table")
        return factors.use_table_ratios(rec, self.industry)

    @cached_property
    def account_measures(self) -> DataFrame:
        rec = factors.chosen_records(self.inputs.api_responses, "accounts")
        return factors.account_measures(rec)

    @cached_property
    def input_ratios(self) -> DataFrame:
        return factors.input_cost_ratios(self.account_measures)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return factors.industry_crosswalk(self.inputs.industry_labels)

    @cached_property
    def labor_factors_all(self) -> DataFrame:
        return factors.labor_factors_from_cells(self.inputs.sheet_cells, self.inputs.industry_labels)

    @cached_property
    def labor_factors(self) -> DataFrame:
        return self.labor_factors_all.where(F.col("path") == self.workbook)

    # costs
    @cached_property
    def method_a(self) -> DataFrame:
        return costs.cost_aggregate_method(self.annual, self.multiplier, self.use_ratios)

    @cached_property
    def method_b(self) -> DataFrame:
        return costs.cost_sector_method(self.panel_detail, self.labor_factors, self.input_ratios)

    @cached_property
    def compared(self) -> DataFrame:
        return costs.compare_cost_methods(self.method_a, self.method_b)
