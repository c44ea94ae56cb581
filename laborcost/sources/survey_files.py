"""Which survey worksheet files are read, their year, and their latest delivery.

A yearly survey file sits in a folder ``oesm<yy>in4`` and its base name
contains ``natsector_M20<yy>_dl`` with the same two digits. Lock-file copies
(with ``$`` in the path), detailed-industry files and misplaced files of
another year are not read. A file may be delivered again later under the same
path; only its latest delivery counts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.sources.storage import saved

_FOLDER = r"^oesm([0-9]{2})in4$"


def _folder(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_survey_file(path: Column) -> Column:
    """True for a yearly survey file path (case-sensitive match)."""
    folder = _folder(path)
    yy = F.regexp_extract(folder, _FOLDER, 1)
    return (folder.rlike(_FOLDER)
            & F.contains(base_name(path), F.concat(F.lit("natsector_M20"), yy, F.lit("_dl")))
            & ~F.contains(path, F.lit("$")))


def survey_year(path: Column) -> Column:
    """First run of four ASCII digits in the base name, as INT."""
    return F.regexp_substr(base_name(path), F.lit("[0-9]{4}")).cast("int")


def file_set_scan(wage_rows: DataFrame) -> DataFrame:
    """One row per distinct path: ``selected``, survey ``year`` (selected paths only),
    number of ``deliveries`` and ``latest_ingested_at``.

    Aggregates (path, ingested_at) first so that a path holding many rows is
    collapsed map-side before the shuffle.
    """
    per_delivery = wage_rows.select("path", "ingested_at").distinct()
    sel = is_survey_file(F.col("path"))
    return (per_delivery.groupBy("path")
            .agg(F.count("ingested_at").cast("int").alias("deliveries"),
                 F.max("ingested_at").alias("latest_ingested_at"))
            .select("path", sel.alias("selected"),
                    F.when(sel, survey_year(F.col("path"))).alias("year"),
                    "deliveries", "latest_ingested_at"))


def survey_paths(wage_rows: DataFrame) -> DataFrame:
    """``(path, year, first_at, latest_at)`` of the survey files: their survey year, first and latest delivery.

    Paths are few beside rows, so names are matched once a path, and the table is saved
    with the outcome: a test of ``path`` itself would be repeated on all rows it is joined with.
    """
    paths = (wage_rows.groupBy("path").agg(F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("latest_at"))
             .select("path", survey_year(F.col("path")).alias("year"), "first_at", "latest_at",
                     is_survey_file(F.col("path")).alias("selected")))
    return saved(paths, "survey-paths").where("selected").drop("selected")


def _delivered_rows(wage_rows: DataFrame, *versions: str) -> DataFrame:
    """Rows of selected paths from these of their deliveries (``first``, ``latest``), first worksheet
    only, with the file's survey ``year`` added, and for each version whether the row belongs to it.

    Later steps fail the job on a bad cell, and the optimizer may run them before other files
    and deliveries are dropped. So cells are kept by a test that needs the table of files; an
    equality would not do, as the optimizer can then put the row's own time on both sides.
    """
    tests = {"first": F.col("ingested_at") <= F.col("first_at"), "latest": F.col("ingested_at") >= F.col("latest_at")}
    belongs = {v: tests[v] for v in versions}
    wanted = reduce(or_, belongs.values())
    cells = {c: F.when(wanted, F.col(c)) for c in ("tot_emp", "a_mean")}
    return (wage_rows.where(F.col("sheet_idx") == 1).join(survey_paths(wage_rows), "path").where(wanted).withColumns(cells)
            .select(*wage_rows.columns, "year", *(b.alias(v) for v, b in belongs.items())))


def current_survey_rows(wage_rows: DataFrame) -> DataFrame:
    """Rows of selected paths from their latest delivery, first worksheet only,
    with the file's survey ``year`` added."""
    return _delivered_rows(wage_rows, "latest").drop("latest")


def first_and_latest_survey_rows(wage_rows: DataFrame) -> DataFrame:
    """Like ``current_survey_rows``, but from each file's first and its latest delivery. The columns
    ``first`` and ``latest`` say which of them a row belongs to; a file's only delivery is both."""
    return _delivered_rows(wage_rows, "first", "latest")


FILE_SET_SCAN_SQL = """
WITH p AS (
  SELECT path, count(DISTINCT ingested_at) AS deliveries, max(ingested_at) AS latest_ingested_at
  FROM wage_rows GROUP BY path
), s AS (
  SELECT *, split_part(path, '/', 1) AS folder,
         regexp_replace(path, '^.*/', '') AS base
  FROM p
), t AS (
  SELECT *, regexp_full_match(folder, 'oesm[0-9]{2}in4')
            AND contains(base, 'natsector_M20' || substr(folder, 5, 2) || '_dl')
            AND NOT contains(path, '$') AS selected
  FROM s
)
SELECT path, selected,
       CASE WHEN selected THEN CAST(regexp_extract(base, '[0-9]{4}') AS INTEGER) END AS year,
       CAST(deliveries AS INTEGER) AS deliveries, latest_ingested_at
FROM t
"""
