"""Declared-schema readers of the four raw tables.

Every reader passes a schema, so no column is inferred (codes such as ``11``
stay text) and Parquet scans get column pruning and filter pushdown.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from laborcost import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads ``<base>/<name>.parquet`` with the table's declared schema."""
    schema = {
        "wage_rows": schemas.WAGE_ROWS,
        "sheet_cells": schemas.SHEET_CELLS,
        "api_responses": schemas.API_RESPONSES,
        "industry_labels": schemas.INDUSTRY_LABELS,
    }[name]
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The raw tables of one input folder."""

    wage_rows: DataFrame
    sheet_cells: DataFrame
    api_responses: DataFrame
    industry_labels: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Inputs":
        return cls(*(read_table(spark, base, n) for n in
                     ("wage_rows", "sheet_cells", "api_responses", "industry_labels")))
