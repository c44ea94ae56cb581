"""Wage observations, occupation code sets and headcount-weighted wage panels.

Sums of headcount and payroll are kept as exact integers; the mean wage is
payroll over headcount, so partition order cannot change a result. The panel
carries its payroll internally so that it can be rolled up again exactly.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.functions import parse_suppressed_number, ratio, require
from laborcost.schemas import PUBLIC_ADMINISTRATION
from laborcost.sources.sheets import hybrid_crosswalk, legacy_crosswalk
from laborcost.sources.storage import saved
from laborcost.sources.survey_files import current_survey_rows

OBSERVATION_COLUMNS = ["area", "year", "occ_code", "occ_title", "naics", "tot_emp", "a_mean"]


def parse_observations(current_rows: DataFrame) -> DataFrame:
    """Typed cells of current survey rows, public administration dropped (a null
    sector is kept), before repeats are removed. Other columns pass through."""
    return (current_rows
            .where(~F.col("naics").eqNullSafe(PUBLIC_ADMINISTRATION))
            .withColumns({"tot_emp": parse_suppressed_number(F.col("tot_emp"), "tot_emp"),
                          "a_mean": parse_suppressed_number(F.col("a_mean"), "a_mean")}))


def whole_cells() -> Column:
    """Row check that fails the job on a fractional headcount or wage cell."""
    def ok(c: str) -> Column:
        n = F.col(c).getField("number")
        return n.isNull() | (n == F.floor(n))
    return require(ok("tot_emp") & ok("a_mean"),
                   F.concat(F.lit("fractional headcount or wage in "), F.col("path"),
                            F.lit(" row "), F.col("row").cast("string")))


def wage_observations(wage_rows: DataFrame) -> DataFrame:
    """Typed wage observations of the current survey rows: one row per distinct
    ``area, year, occ_code, occ_title, naics, tot_emp, a_mean``."""
    return parse_observations(current_survey_rows(wage_rows)).select(*OBSERVATION_COLUMNS).distinct()


def occupation_code_set(hybrid: DataFrame, legacy: DataFrame) -> DataFrame:
    """For every hybrid code (target), the codes that stand for it in any survey
    vintage: one hop through the two crosswalks, joined on the 2010 code."""
    h = hybrid.where(F.col("oes19").isNotNull()).select("oes19", "oes18", "soc10")
    lg = legacy.where(F.col("soc10").isNotNull()).select(
        F.col("soc10").alias("l_soc10"), "oes10", "soc00")
    joined = h.join(lg, h.soc10 == lg.l_soc10, "left")
    codes = F.array("oes19", "oes18", "soc10", "oes10", "soc00")
    return (joined.select(F.col("oes19").alias("target"), F.explode(codes).alias("occ_code"))
            .where(F.col("occ_code").isNotNull()).distinct())


def code_set_from_cells(cells: DataFrame) -> DataFrame:
    return occupation_code_set(hybrid_crosswalk(cells), legacy_crosswalk(cells))


def complete_target_observations(observations: DataFrame, code_set: DataFrame) -> DataFrame:
    """Observations counted for each target whose code set holds their code,
    rows with a null in any used column removed."""
    needed = ["year", "occ_code", "occ_title", "naics", "tot_emp", "a_mean"]
    complete = observations.where(reduce(and_, [F.col(c).isNotNull() for c in needed]))
    return complete.join(code_set, "occ_code", "inner")


def payroll() -> Column:
    """Headcount times mean wage, in a type whose sums do not overflow."""
    return F.col("tot_emp").cast("decimal(19,0)") * F.col("a_mean").cast("decimal(19,0)")


def panel_with_payroll(target_obs: DataFrame, keys: list[str]) -> DataFrame:
    """Headcount, exact payroll and weighted mean wage per ``keys``."""
    return (target_obs.groupBy(*keys)
            .agg(F.sum("tot_emp").alias("tot_emp"),
                 F.sum(payroll()).alias("payroll"))
            .withColumn("a_mean", ratio(F.col("payroll"), F.col("tot_emp"))))


def panel_of_rows(rows: DataFrame, cells: DataFrame, by: tuple[str, ...] = (), versions: tuple[str, ...] = ()) -> DataFrame:
    """The wage panel of these survey rows with its payroll column, per target, year
    and sector, kept apart by the columns ``by``. With ``versions``, columns that tell
    whether a row belongs to a version, there is a panel for each, named in ``version``.

    Survey rows are reduced to the codes of any target before repeats are
    removed: the code filter is row-level, so it commutes with ``distinct`` and
    cuts the shuffled volume to the target occupations.
    """
    codes = saved(code_set_from_cells(cells), "code-set")
    wanted = codes.select("occ_code").distinct()
    rows = rows.where(whole_cells()).join(wanted, "occ_code", "left_semi")
    columns = [*dict.fromkeys([*OBSERVATION_COLUMNS, *by])]
    if not versions:
        obs = parse_observations(rows).select(*columns).distinct()
        return panel_with_payroll(complete_target_observations(obs, codes), [*by, "target", "year", "naics"])
    # An observation is moved once, and repeated for its versions only afterwards.
    obs = parse_observations(rows).groupBy(*columns).agg(*(F.max(v).alias(v) for v in versions))
    obs = obs.withColumn("version", F.explode(F.array_compact(F.array(*(F.when(F.col(v), F.lit(v)) for v in versions)))))
    return panel_with_payroll(complete_target_observations(obs, codes), ["version", *by, "target", "year", "naics"])


def wage_panel_detail(wage_rows: DataFrame, cells: DataFrame, by_area: bool = False) -> DataFrame:
    """The wage panel of the current survey rows with its payroll column, per target,
    year and sector (and area when ``by_area``)."""
    return panel_of_rows(current_survey_rows(wage_rows), cells, ("area",) if by_area else ())


def wage_panel(wage_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Headcount and headcount-weighted mean wage per target, year and sector,
    summed over areas."""
    return wage_panel_detail(wage_rows, cells).select("target", "year", "naics", "tot_emp", "a_mean")


def wage_panel_by_area(wage_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """The wage panel kept separate for each survey area."""
    return (wage_panel_detail(wage_rows, cells, by_area=True)
            .select("area", "target", "year", "naics", "tot_emp", "a_mean"))


def annual_mean_wage(panel_detail: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Economy-wide headcount and weighted mean wage per target and year (and
    ``keys``). Null if any sector's mean is null or the headcount sum is 0."""
    keys = ["target", "year"] if keys is None else keys
    return (panel_detail.groupBy(*keys)
            .agg(F.sum("tot_emp").alias("tot_emp"), F.sum("payroll").alias("payroll"),
                 (F.count("a_mean") == F.count(F.lit(1))).alias("complete"))
            .select(*keys, "tot_emp",
                    F.when(F.col("complete"), ratio(F.col("payroll"), F.col("tot_emp")))
                    .alias("mean_wage")))


def global_weighted_mean(observations: DataFrame) -> DataFrame:
    """Weighted mean wage per occupation code over everything, before any
    crosswalk. A null headcount or wage anywhere in a code makes both null."""
    complete = (F.count("tot_emp") == F.count(F.lit(1))) & (F.count("a_mean") == F.count(F.lit(1)))
    agg = (observations.groupBy("occ_code")
           .agg(F.count(F.lit(1)).alias("n_rows"), complete.alias("complete"),
                F.sum("tot_emp").alias("emp"), F.sum(payroll()).alias("pay")))
    return agg.select("occ_code", "n_rows",
                      F.when(F.col("complete"), F.col("emp")).alias("tot_emp"),
                      F.when(F.col("complete"), ratio(F.col("pay"), F.col("emp"))).alias("mean_wage"))


CURRENT_ROWS_SQL = """
WITH latest AS (
  SELECT path, max(ingested_at) AS ingested_at FROM wage_rows GROUP BY path
), sel AS (
  SELECT path, ingested_at,
         CAST(regexp_extract(regexp_replace(path, '^.*/', ''), '[0-9]{4}') AS INTEGER) AS year
  FROM latest
  WHERE regexp_full_match(split_part(path, '/', 1), 'oesm[0-9]{2}in4')
    AND contains(regexp_replace(path, '^.*/', ''),
                 'natsector_M20' || substr(split_part(path, '/', 1), 5, 2) || '_dl')
    AND NOT contains(path, '$')
)
SELECT w.*, sel.year FROM wage_rows w JOIN sel USING (path, ingested_at) WHERE w.sheet_idx = 1
"""

PARSE_CELL_SQL = """CASE WHEN {c}.number IS NOT NULL THEN
         CASE WHEN {c}.number = floor({c}.number) THEN CAST({c}.number AS BIGINT)
              ELSE error('fractional') END
       WHEN regexp_full_match({c}.text, '[0-9]{{2,}}') THEN TRY_CAST({c}.text AS BIGINT) END"""

WAGE_OBSERVATIONS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT DISTINCT area, year, occ_code, occ_title, naics,
       {PARSE_CELL_SQL.format(c='tot_emp')} AS tot_emp,
       {PARSE_CELL_SQL.format(c='a_mean')} AS a_mean
FROM cur WHERE naics IS DISTINCT FROM '99'
"""


CELL_TEXT_SQL = """coalesce(text, CASE WHEN number = floor(number) AND abs(number) < 1e15
                             THEN CAST(CAST(number AS BIGINT) AS VARCHAR)
                             ELSE CAST(number AS VARCHAR) END)"""

OCCUPATION_CODE_SET_SQL = f"""
WITH h AS (
  SELECT path, row,
         max({CELL_TEXT_SQL}) FILTER (WHERE col = 1) AS oes19,
         max({CELL_TEXT_SQL}) FILTER (WHERE col = 5) AS oes18,
         max({CELL_TEXT_SQL}) FILTER (WHERE col = 7) AS soc10
  FROM sheet_cells
  WHERE sheet = 'OES2019 Hybrid' AND row BETWEEN 7 AND 874 AND col BETWEEN 1 AND 9
  GROUP BY path, row
), l AS (
  SELECT path, row,
         max({CELL_TEXT_SQL}) FILTER (WHERE col = 1) AS oes10,
         max({CELL_TEXT_SQL}) FILTER (WHERE col = 3) AS soc10,
         max({CELL_TEXT_SQL}) FILTER (WHERE col = 5) AS soc00
  FROM sheet_cells
  WHERE sheet = 'OES use of combined SOC data.' AND row BETWEEN 11 AND 838 AND col BETWEEN 1 AND 6
  GROUP BY path, row
), j AS (
  SELECT h.oes19, h.oes18, h.soc10, l.oes10, l.soc00
  FROM h LEFT JOIN l ON h.soc10 = l.soc10 WHERE h.oes19 IS NOT NULL
)
SELECT DISTINCT target, occ_code FROM (
  SELECT oes19 AS target, unnest([oes19, oes18, soc10, oes10, soc00]) AS occ_code FROM j
) WHERE occ_code IS NOT NULL
"""

WAGE_PANEL_DETAIL_SQL = f"""
WITH obs AS ({WAGE_OBSERVATIONS_SQL}),
codes AS ({OCCUPATION_CODE_SET_SQL}),
t AS (
  SELECT c.target, o.* FROM obs o JOIN codes c USING (occ_code)
  WHERE o.year IS NOT NULL AND o.occ_title IS NOT NULL AND o.naics IS NOT NULL
    AND o.tot_emp IS NOT NULL AND o.a_mean IS NOT NULL
)
SELECT target, year, naics, CAST(sum(tot_emp) AS BIGINT) AS tot_emp,
       CAST(sum(tot_emp * a_mean) AS BIGINT) AS payroll,
       CASE WHEN sum(tot_emp) = 0 THEN NULL
            ELSE CAST(sum(tot_emp * a_mean) AS DOUBLE) / CAST(sum(tot_emp) AS DOUBLE) END AS a_mean
FROM t GROUP BY target, year, naics
"""

WAGE_PANEL_SQL = f"""
SELECT target, year, naics, tot_emp, a_mean FROM ({WAGE_PANEL_DETAIL_SQL})
"""

WAGE_PANEL_BY_AREA_SQL = f"""
WITH obs AS ({WAGE_OBSERVATIONS_SQL}),
codes AS ({OCCUPATION_CODE_SET_SQL}),
t AS (
  SELECT c.target, o.* FROM obs o JOIN codes c USING (occ_code)
  WHERE o.year IS NOT NULL AND o.occ_title IS NOT NULL AND o.naics IS NOT NULL
    AND o.tot_emp IS NOT NULL AND o.a_mean IS NOT NULL
)
SELECT area, target, year, naics, CAST(sum(tot_emp) AS BIGINT) AS tot_emp,
       CAST(sum(tot_emp * a_mean) AS DOUBLE) / nullif(sum(tot_emp), 0) AS a_mean
FROM t GROUP BY area, target, year, naics
"""
