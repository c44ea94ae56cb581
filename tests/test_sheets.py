"""Tables read from cells: ranges by name and place, and the labor factors of a small
value-added workbook. All cells are made up for the tests."""

from __future__ import annotations

import pytest

from laborcost import schemas
from laborcost.operators import factors
from laborcost.sources import sheets


def _cells(spark, *cells):
    """``(path, sheet_idx, sheet, row, col, value)`` as a cell table."""
    rows = [(*c[:5], c[5] if isinstance(c[5], str) else None, float(c[5]) if not isinstance(c[5], str) else None) for c in cells]
    return spark.createDataFrame(rows, schemas.SHEET_CELLS)


def test_cell_ranges():
    assert sheets.cell_range("A7:I874") == ((7, 874), (1, 9))
    assert sheets.cell_range("$AB$10:c2") == ((2, 10), (3, 28))
    for wrong in ("A7", "A:I", "7:9", "A0:B2", "A1:B2:C3"):
        with pytest.raises(ValueError):
            sheets.cell_range(wrong)


def test_a_range_is_named_by_its_first_row(spark):
    sheet = lambda path, idx, name, *cells: [(path, idx, name, *c) for c in cells]
    head = [(7, 1, " Code\u00a0"), (7, 2, "Title"), (7, 4, "Title"), (7, 5, 2019)]
    cells = _cells(spark, *sheet("a", 1, "Codes", *head, (6, 1, "above"), (8, 1, "11-1011"), (8, 5, 12.0), (9, 3, "x"), (9, 6, "outside"), (11, 1, "below")),
                   *sheet("b", 1, "Other", *head, (8, 4, " kept ")), *sheet("a", 2, "Codes", (8, 1, "other sheet")))
    found = sheets.named_range_table(cells, "A7:E10")
    assert found.columns == ["path", "row", "Code", "Title", "column_3", "column_4", "2019"]
    assert {tuple(r) for r in found.collect()} == {("a", 8, "11-1011", None, None, None, "12"), ("a", 9, None, None, "x", None, None), ("b", 8, None, None, None, " kept ", None)}
    by_name = sheets.named_range_table(cells.where("sheet_idx = 1"), "A7:E10", "Codes")
    assert {r.path for r in by_name.collect()} == {"a"}
    with pytest.raises(ValueError):
        sheets.named_range_table(_cells(spark, ("a", 1, "S", 1, 1, "x"), ("b", 1, "S", 1, 1, "y")), "A1:A9")


def _workbook(spark):
    """A value-added workbook with the sheets in an order of its own, two industries and two years."""
    measures = ["Compensation of employees", "Value Added", "Wages and salaries", "Gross operating surplus", "Taxes on production and imports, less subsidies"]
    cells = [("va", 1, "Contents", 5 + i, 3, f" {m} ") for i, m in enumerate(measures)]
    values = {"Compensation of employees": {(11, 14): 150, (11, 15): 90, (12, 14): 60, (13, 14): 8}, "Wages and salaries": {(11, 14): 100, (11, 15): 60, (12, 14): 48, (13, 14): 4}}
    for i, measure in enumerate(measures, start=2):
        cells += [("va", i, f"T{i}", row, 2, name) for row, name in ((11, " Farms"), (12, "Retail trade\u00a0"), (13, "Unlisted"))]
        cells += [("va", i, f"T{i}", row, col, value) for (row, col), value in values.get(measure, {k: 1 for k in values["Wages and salaries"]}).items()]
    # A withheld surplus: Farms has no factor in 2009.
    cells = [c for c in cells if c[1:2] + c[3:5] != (5, 11, 15)] + [("va", 5, "T5", 11, 15, "(D)")]
    return _cells(spark, *cells, ("other", 1, "Data", 5, 3, "Wages and salaries"))


def test_measures_are_found_by_the_contents_sheet(spark):
    found = {(r.measure, r.sheet_idx, r.sheet) for r in sheets.sheet_index_lookup(_workbook(spark)).collect()}
    assert found == {("Compensation of employees", 2, "T2"), ("Value Added", 3, "T3"), ("Wages and salaries", 4, "T4"),
                     ("Gross operating surplus", 5, "T5"), ("Taxes on production and imports, less subsidies", 6, "T6")}


def test_components_are_read_by_position(spark):
    panel = sheets.component_panel(_workbook(spark)).collect()
    assert len(panel) == 3 * 5 * 12
    value = {(r.industry, r.year, r.measure): r.value for r in panel}
    assert value["Farms", 2008, "Compensation of employees"] == 150 and value["Retail trade", 2008, "Wages and salaries"] == 48
    assert value["Farms", 2009, "Gross operating surplus"] is None and value["Farms", 2010, "Value Added"] is None


def test_labor_factors_of_a_small_workbook(spark):
    labels = spark.createDataFrame([("11", "Farms (A,Q)", 1), ("44QR", "Retail trade (A,Q)", 2), ("445", "Unlisted  (A,Q)", 3), ("11X", "Unlisted (A,Q)", 4)],
                                   schemas.INDUSTRY_LABELS)
    found = factors.labor_factors_from_cells(_workbook(spark), labels)
    # "Unlisted " keeps its space, and the other label comes after the first of its code. Codes of the accounts become the survey's sector ranges.
    assert {(r.path, r.year, r.naics, r.l_w) for r in found.collect()} == {("va", 2008, "11", 1.5), ("va", 2008, "44-45", 1.25)}
