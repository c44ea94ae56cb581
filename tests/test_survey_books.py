"""Survey workbooks as rows: columns are named by the first row, and cells never leave
their row. The rows are made up for the test."""

from __future__ import annotations

from laborcost.sources.sheets import headed_table
from laborcost.sources.storage import saved

ROWS = "path string, sheet_idx int, sheet string, row int, cells array<struct<number: double, text: string>>"


def text(*values):
    return [v if v is None else (None, v) for v in values]


def test_columns_are_named_by_the_first_row_without_moving_cells(spark):
    rows = saved(spark.createDataFrame([
        ("a.xlsx", 1, "s", 1, text("AREA", None, " naics ", "other")),
        ("a.xlsx", 1, "s", 2, [(None, "X"), None, (11.0, None), (None, "-")]),
        ("a.xlsx", 1, "s", 3, text("Y")),
        ("a.xlsx", 1, "s", 4, text(None, None, None, "-")),
        ("b.xlsx", 1, "s", 1, text("Naics", "Area")),
        ("b.xlsx", 1, "s", 2, text("22", "Z")),
        ("c.xlsx", 1, "s", 2, text("no", "header")),
    ], ROWS), "test")
    table = headed_table(rows, ["area", "naics", "occ_code"])
    assert "Exchange hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.path, r.row, r.area and r.area.text, r.naics and tuple(r.naics), r.occ_code) for r in table.collect()) == [
        ("a.xlsx", 2, "X", (11.0, None), None), ("a.xlsx", 3, "Y", None, None), ("b.xlsx", 2, "Z", (None, "22"), None)]
