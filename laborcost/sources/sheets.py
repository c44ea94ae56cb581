"""Tables read from a cell table ``(path, sheet_idx, sheet, row, col, text, number)``.

A sheet range becomes a table with one grouped aggregation per range: cells
are filtered to the range (pushed into the scan), grouped by worksheet row,
and each wanted column is picked with a conditional aggregate. No pivot over
data-dependent values is needed, so the output schema is fixed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost import schemas
from laborcost.functions import cell_text, strip_space
from laborcost.sources.storage import saved
from laborcost.sources.workbooks import column_number


def _in_range(first: int, last: int, c: str):
    return F.col(c).between(first, last)


def cell_range(text: str) -> tuple[tuple[int, int], tuple[int, int]]:
    """First and last row and first and last column of a range such as ``A7:I874``."""
    found = re.fullmatch(r"([A-Z]+)([1-9][0-9]*):([A-Z]+)([1-9][0-9]*)", text.replace("$", "").upper())
    if not found:
        raise ValueError(f"not a cell range: {text}")
    left, top, right, bottom = found.groups()
    rows, cols = sorted((int(top), int(bottom))), sorted((column_number(left), column_number(right)))
    return (rows[0], rows[1]), (cols[0], cols[1])


def _on_sheet(sheet: str | int) -> Column:
    """Cells of the sheet with this name or at this place (from 1)."""
    return F.col("sheet") == sheet if isinstance(sheet, str) else F.col("sheet_idx") == sheet


def named_range_table(cells: DataFrame, area: str, sheet: str | int = 1) -> DataFrame:
    """A range such as ``A7:I874`` of a sheet, given by name or place, as a table: ``path, row`` and a column
    of text for each column of the range, named by the stripped texts of the range's first row.

    A column without a name, or with the name of one before it, is called ``column_<n>`` by its place in the
    sheet. All workbooks in ``cells`` must have the same names, else the call fails.
    """
    (top, bottom), cols = cell_range(area)
    text = strip_space(cell_text(F.col("text"), F.col("number")))
    header = (cells.where(_on_sheet(sheet) & (F.col("row") == top) & _in_range(*cols, "col"))
              .groupBy("col").agg(F.min(text).alias("name"), F.max(text).alias("other")).collect())
    if any(h["name"] != h["other"] for h in header):
        raise ValueError(f"workbooks name the columns of {area} differently")
    names, picks = {h["col"]: h["name"] for h in header}, {}
    for col in range(cols[0], cols[1] + 1):
        name = names.get(col)
        picks[name if name and name not in (*picks, "path", "row") else f"column_{col}"] = col
    return range_table(cells, sheet, (top + 1, bottom), cols, picks)


def range_table(cells: DataFrame, sheet: str | int, rows: tuple[int, int], cols: tuple[int, int],
                picks: dict[str, int]) -> DataFrame:
    """One row per path and worksheet row in ``rows`` with at least one cell in
    ``cols``; each output column of ``picks`` is the text of one column (a
    numeric cell written without a trailing ``.0``; a missing cell is null)."""
    txt = cell_text(F.col("text"), F.col("number"))
    in_range = cells.where(_on_sheet(sheet) & _in_range(*rows, "row") & _in_range(*cols, "col"))
    return (in_range.groupBy("path", "row")
            .agg(*[F.max(F.when(F.col("col") == c, txt)).alias(name) for name, c in picks.items()]))


def headed_table(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``path, sheet, sheet_idx, row`` and the cell (number, text) of each of ``columns``
    for every row below the first, where a sheet's first row names its columns in any
    letter case and order. ``rows`` hold their ``cells`` in an array from column A on; they
    are read twice, so they should be a saved table. Rows without any such cell are left out.

    Only the first rows are joined with the others, so no cell is moved.
    """
    names = F.transform("cells", lambda c: F.lower(strip_space(c["text"])))
    places = {c: F.filter(F.transform("names", lambda n, i: F.when(n == c, i)), lambda i: i.isNotNull()) for c in columns}
    heads = (rows.where(F.col("row") == 1).select("path", "sheet_idx", names.alias("names"))
             .select("path", "sheet_idx", F.struct(*(p.alias(c) for c, p in places.items())).alias("places")).distinct())
    found = {c: F.array_max(F.transform(F.col("places")[c], lambda i: F.get("cells", i))) for c in columns}
    return (rows.where(F.col("row") > 1).join(saved(heads, "sheet-heads"), ["path", "sheet_idx"])
            .select("path", "sheet", "sheet_idx", "row", *(cell.alias(c) for c, cell in found.items()))
            .where(F.coalesce(*columns).isNotNull()))


def hybrid_crosswalk(cells: DataFrame) -> DataFrame:
    """The hybrid occupation crosswalk sheet: ``path, row, oes19, title, oes18,
    soc10`` plus the stripped header texts of its header row."""
    body = range_table(cells, schemas.HYBRID_SHEET, schemas.HYBRID_ROWS, schemas.HYBRID_COLS,
                       {"oes19": 1, "title": 2, "oes18": 5, "soc10": 7})
    first, last = schemas.HYBRID_COLS
    txt = strip_space(cell_text(F.col("text"), F.col("number")))
    header = (cells.where((F.col("sheet") == schemas.HYBRID_SHEET)
                          & (F.col("row") == schemas.HYBRID_HEADER_ROW)
                          & _in_range(first, last, "col"))
              .groupBy("path")
              .agg(F.array(*[F.max(F.when(F.col("col") == c, txt)) for c in range(first, last + 1)])
                   .alias("header")))
    empty_header = F.array(*[F.lit(None).cast("string")] * (last - first + 1))
    return (body.join(header, "path", "left")
            .select("path", "row", "oes19", "title", "oes18", "soc10",
                    F.coalesce("header", empty_header).alias("header")))


def legacy_crosswalk(cells: DataFrame) -> DataFrame:
    """The older combined-classification crosswalk sheet: ``path, row, oes10, soc10, soc00``."""
    return range_table(cells, schemas.LEGACY_SHEET, schemas.LEGACY_ROWS, schemas.LEGACY_COLS,
                       {"oes10": 1, "soc10": 3, "soc00": 5})


def sheet_names(cells: DataFrame) -> DataFrame:
    """``(path, sheet_idx, sheet)`` of every sheet that holds a cell."""
    return cells.groupBy("path", "sheet_idx").agg(F.min("sheet").alias("sheet"))


def contents_workbooks(cells: DataFrame) -> DataFrame:
    """Paths whose first sheet is the contents sheet of a value-added workbook."""
    return (cells.where((F.col("sheet_idx") == 1) & (F.col("sheet") == schemas.CONTENTS_SHEET))
            .select("path").distinct())


def sheet_index_lookup(cells: DataFrame) -> DataFrame:
    """Measure label of each listed sheet: label i (row 4 + i, column 3 of the
    contents sheet, i = 1 to 13) names sheet_idx i + 1."""
    first = schemas.CONTENTS_FIRST_LABEL_ROW
    last = first + schemas.CONTENTS_LABEL_COUNT - 1
    labels = (cells.where((F.col("sheet_idx") == 1) & (F.col("sheet") == schemas.CONTENTS_SHEET)
                          & (F.col("col") == schemas.CONTENTS_LABEL_COL)
                          & F.col("row").between(first, last) & F.col("text").isNotNull())
              .select("path", strip_space(F.col("text")).alias("measure"),
                      (F.col("row") - (first - 2)).alias("sheet_idx")))
    names = sheet_names(cells.where(F.col("sheet_idx").between(2, schemas.CONTENTS_LABEL_COUNT + 1)))
    return labels.join(names, ["path", "sheet_idx"], "left").select("path", "measure", "sheet_idx", "sheet")


def industry_rows(cells: DataFrame) -> DataFrame:
    """Industry names of the value-added workbooks (those whose first sheet is the
    contents sheet): text cells of sheet 2, column 2, rows 11 to 96, stripped of
    surrounding white space."""
    names = (cells.where((F.col("sheet_idx") == 2) & (F.col("col") == schemas.INDUSTRY_COL)
                         & F.col("row").between(*schemas.INDUSTRY_ROWS) & F.col("text").isNotNull())
             .select("path", "row", strip_space(F.col("text")).alias("industry")))
    return names.join(contents_workbooks(cells), "path", "left_semi")


def component_panel(cells: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Value-added components by workbook, industry row, year and measure.

    Each measure sheet has the same shape, so the value of industry row r and
    year y is the cell at (measure sheet, r, 14 + y - 2008). Text cells
    (withheld values) and missing cells give null. The grid is expanded from the
    fixed year range and the at most 13 listed measures of each workbook, then
    the numeric cells are attached by a left join on their position.
    """
    lookup = sheet_index_lookup(cells) if lookup is None else lookup
    years = F.sequence(F.lit(schemas.FIRST_YEAR), F.lit(schemas.LAST_YEAR))
    measures = (lookup.groupBy("path")
                .agg(F.collect_list(F.struct("measure", "sheet_idx")).alias("measures")))
    grid = (industry_rows(cells).join(measures, "path", "inner")
            .select("path", "row", "industry", F.explode("measures").alias("m"),
                    F.explode(years).alias("year"))
            .select("path", "row", "industry", "year", F.col("m.measure").alias("measure"),
                    F.col("m.sheet_idx").alias("sheet_idx"),
                    (F.col("year") - schemas.FIRST_YEAR + schemas.FIRST_YEAR_COL).alias("col")))
    last_col = schemas.FIRST_YEAR_COL + schemas.LAST_YEAR - schemas.FIRST_YEAR
    values = (cells.where(F.col("row").between(*schemas.INDUSTRY_ROWS)
                          & F.col("col").between(schemas.FIRST_YEAR_COL, last_col)
                          & (F.col("sheet_idx") >= 2))
              .groupBy("path", "sheet_idx", "row", "col").agg(F.max("number").alias("value")))
    return (grid.join(values, ["path", "sheet_idx", "row", "col"], "left")
            .select("path", "row", "industry", "year", "measure", "value"))


SHEET_RANGE_TABLE_SQL = """
WITH c AS (
  SELECT path, row, col,
         coalesce(text, CASE WHEN number = floor(number) AND abs(number) < 1e15
                             THEN CAST(CAST(number AS BIGINT) AS VARCHAR)
                             ELSE CAST(number AS VARCHAR) END) AS t
  FROM sheet_cells WHERE sheet = 'OES2019 Hybrid'
), b AS (
  SELECT path, row,
         max(t) FILTER (WHERE col = 1) AS oes19, max(t) FILTER (WHERE col = 2) AS title,
         max(t) FILTER (WHERE col = 5) AS oes18, max(t) FILTER (WHERE col = 7) AS soc10
  FROM c WHERE row BETWEEN 7 AND 874 AND col BETWEEN 1 AND 9 GROUP BY path, row
), h AS (
  SELECT path, [
    max(CASE WHEN col = 1 THEN regexp_replace(t, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END),
    max(CASE WHEN col = 2 THEN regexp_replace(t, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END),
    max(CASE WHEN col = 3 THEN regexp_replace(t, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END),
    max(CASE WHEN col = 4 THEN regexp_replace(t, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END),
    max(CASE WHEN col = 5 THEN regexp_replace(t, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END),
    max(CASE WHEN col = 6 THEN regexp_replace(t, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END),
    max(CASE WHEN col = 7 THEN regexp_replace(t, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END),
    max(CASE WHEN col = 8 THEN regexp_replace(t, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END),
    max(CASE WHEN col = 9 THEN regexp_replace(t, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END)
  ] AS header
  FROM c WHERE row = 6 AND col BETWEEN 1 AND 9 GROUP BY path
)
SELECT b.path, b.row, oes19, title, oes18, soc10, header FROM b LEFT JOIN h USING (path)
"""

LEGACY_CROSSWALK_TABLE_SQL = """
WITH c AS (
  SELECT path, row, col,
         coalesce(text, CASE WHEN number = floor(number) AND abs(number) < 1e15
                             THEN CAST(CAST(number AS BIGINT) AS VARCHAR)
                             ELSE CAST(number AS VARCHAR) END) AS t
  FROM sheet_cells WHERE sheet = 'OES use of combined SOC data.'
)
SELECT path, row,
       max(t) FILTER (WHERE col = 1) AS oes10, max(t) FILTER (WHERE col = 3) AS soc10,
       max(t) FILTER (WHERE col = 5) AS soc00
FROM c WHERE row BETWEEN 11 AND 838 AND col BETWEEN 1 AND 6 GROUP BY path, row
"""

SHEET_INDEX_LOOKUP_SQL = r"""
WITH books AS (SELECT DISTINCT path FROM sheet_cells WHERE sheet_idx = 1 AND sheet = 'Contents'),
l AS (
  SELECT c.path, regexp_replace(c.text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS measure, c.row - 3 AS sheet_idx
  FROM sheet_cells c SEMI JOIN books USING (path)
  WHERE c.sheet_idx = 1 AND c.col = 3 AND c.row BETWEEN 5 AND 17 AND c.text IS NOT NULL
),
n AS (SELECT path, sheet_idx, min(sheet) AS sheet FROM sheet_cells GROUP BY path, sheet_idx)
SELECT l.path, l.measure, l.sheet_idx, n.sheet FROM l LEFT JOIN n USING (path, sheet_idx)
"""

COMPONENT_PANEL_SQL = r"""
WITH l AS (""" + SHEET_INDEX_LOOKUP_SQL + r"""),
books AS (SELECT DISTINCT path FROM sheet_cells WHERE sheet_idx = 1 AND sheet = 'Contents'),
ind AS (
  SELECT c.path, c.row, regexp_replace(c.text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS industry
  FROM sheet_cells c SEMI JOIN books USING (path)
  WHERE c.sheet_idx = 2 AND c.col = 2 AND c.row BETWEEN 11 AND 96 AND c.text IS NOT NULL
),
grid AS (
  SELECT i.path, i.row, i.industry, l.measure, l.sheet_idx, y.year
  FROM ind i JOIN l USING (path) CROSS JOIN (SELECT range AS year FROM range(2008, 2020)) y
)
SELECT g.path, g.row, g.industry, CAST(g.year AS INTEGER) AS year, g.measure, v.number AS value
FROM grid g LEFT JOIN sheet_cells v
  ON v.path = g.path AND v.sheet_idx = g.sheet_idx AND v.row = g.row AND v.col = g.year - 2008 + 14
"""
