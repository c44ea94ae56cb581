"""The two monthly cost estimates and their comparison.

Method A loads the economy-wide mean wage of a target occupation with the
compensation multiplier and one industry's overhead ratios. Method B loads
each sector's payroll with that sector's labor factor and input ratios, and
divides by the headcount of the sectors that have a labor factor (S1), though
only sectors that also have input ratios (S2) add cost. Factor tables are a
few rows per year and sector; the panels are aggregated before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.functions import clamp_nonnegative, extract_code, ratio, remap_codes, round_half_even
from laborcost.operators.factors import (
    COMPENSATION_MULTIPLIER_SQL, INPUT_COST_RATIOS_SQL, LABOR_COST_FACTORS_SQL, USE_TABLE_RATIOS_SQL,
)
from laborcost.operators.wages import OCCUPATION_CODE_SET_SQL, WAGE_OBSERVATIONS_SQL, WAGE_PANEL_DETAIL_SQL

MONTHS = 12


def _shared(left: DataFrame, right: DataFrame, keys: list[str]) -> list[str]:
    """The keys that both tables have: those that ``right`` is looked up by."""
    return [k for k in keys if k in left.columns and k in right.columns]


def cost_aggregate_method(annual: DataFrame, multiplier: DataFrame, use_ratios: DataFrame,
                          keys: list[str] | None = None) -> DataFrame:
    """car = mean_wage * multiplier * (1 + ti + gos + top) / 12 per target and
    year present in all three inputs. No clamp; a null input gives null.

    Further ``keys`` may come from any input: areas, versions, or series groups, each
    with its own multiplier."""
    keys = ["target", "year"] if keys is None else keys
    j = annual.join(multiplier, _shared(annual, multiplier, keys))
    j = j.join(use_ratios, _shared(j, use_ratios, keys))
    load = F.lit(1.0) + F.col("ti_coe") + F.col("gos_coe") + F.col("top_coe")
    car = F.col("mean_wage") * F.col("salary_to_total_compensation") * load / MONTHS
    return j.select(*keys, car.alias("car"))


def sector_terms(panel_detail: DataFrame, labor_factors: DataFrame, input_ratios: DataFrame,
                 keys: list[str] | None = None) -> DataFrame:
    """Panel rows of S1 (a labor factor of equal year and sector; each matching
    factor row counts once), with ``in_s2`` and the sector's monthly cost term."""
    keys = [*(["target", "year"] if keys is None else keys), "naics"]
    factors = labor_factors.select(*(k for k in keys if k in labor_factors.columns), "l_w")
    s1 = panel_detail.join(factors, _shared(panel_detail, factors, keys))
    ratios = input_ratios.select(*(k for k in keys if k in input_ratios.columns), "gos_coe", "top_coe", "enepsi_coe",
                                 F.lit(True).alias("in_s2"))
    j = s1.join(ratios, _shared(s1, ratios, keys), "left").withColumn("in_s2", F.coalesce("in_s2", F.lit(False)))
    load = F.lit(1.0) + F.col("gos_coe") + clamp_nonnegative(F.col("top_coe")) + F.col("enepsi_coe")
    payroll = F.when(F.col("a_mean").isNotNull(), F.col("payroll").cast("double"))
    return j.withColumn("term", F.when(F.col("in_s2"), payroll * F.col("l_w") * load))


def cost_sector_method(panel_detail: DataFrame, labor_factors: DataFrame, input_ratios: DataFrame,
                       keys: list[str] | None = None) -> DataFrame:
    """jbsc = sum over S2 of payroll * l_w * (1 + gos + max(top, 0) + enepsi)
    / headcount of S1 / 12, for each target and year with S2 non-empty. A null
    term in S2 makes jbsc null.

    Further ``keys`` may come from any input: areas, versions, or the paths of
    value-added workbooks, each with its own labor factors."""
    keys = ["target", "year"] if keys is None else keys
    t = sector_terms(panel_detail, labor_factors, input_ratios, keys)
    s2 = F.col("in_s2")
    agg = (t.groupBy(*keys)
           .agg(F.sum("tot_emp").alias("s1_emp"), F.sum(F.when(s2, F.col("term"))).alias("num"),
                F.count(F.when(s2, 1)).alias("n2"), F.count(F.when(s2, F.col("term"))).alias("n2_ok")))
    jbsc = F.when(F.col("n2") == F.col("n2_ok"), ratio(F.col("num"), F.col("s1_emp")) / MONTHS)
    return agg.where(F.col("n2") > 0).select(*keys, jbsc.alias("jbsc"))


def compare_cost_methods(a: DataFrame, b: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Both estimates rounded half to even, for keys present in both."""
    keys = ["target", "year"] if keys is None else keys
    return (a.join(b, keys, "inner")
            .select(*keys, round_half_even(F.col("car")).alias("car"),
                    round_half_even(F.col("jbsc")).alias("jbsc")))


def sector_cost_breakdown(panel_detail: DataFrame, labor_factors: DataFrame,
                          input_ratios: DataFrame) -> DataFrame:
    """Each S2 sector's monthly cost and its share of the target-year total."""
    t = sector_terms(panel_detail, labor_factors, input_ratios).where(F.col("in_s2"))
    cost = (t.select("target", "year", "naics", "tot_emp", (F.col("term") / MONTHS).alias("sector_cost")))
    totals = (cost.groupBy("target", "year")
              .agg(F.sum("sector_cost").alias("total"),
                   (F.count("sector_cost") == F.count(F.lit(1))).alias("complete")))
    share = F.when(F.col("complete"), ratio(F.col("sector_cost"), F.col("total")))
    return (cost.join(totals, ["target", "year"], "inner")
            .select("target", "year", "naics", "tot_emp", "sector_cost", share.alias("share")))


def method_b_coverage(panel_detail: DataFrame, labor_factors: DataFrame,
                      input_ratios: DataFrame) -> DataFrame:
    """Headcount of the whole panel, of S1 and of S2, and the share of S1 lost
    to sectors without input ratios, per target and year."""
    panel_emp = panel_detail.groupBy("target", "year").agg(F.sum("tot_emp").alias("panel_emp"))
    t = sector_terms(panel_detail, labor_factors, input_ratios)
    s = (t.groupBy("target", "year")
         .agg(F.sum("tot_emp").alias("s1_emp"),
              F.sum(F.when(F.col("in_s2"), F.col("tot_emp")).otherwise(F.lit(0))).alias("s2_emp")))
    j = panel_emp.join(s, ["target", "year"], "left")
    s1 = F.coalesce(F.col("s1_emp"), F.lit(0).cast("long"))
    s2 = F.coalesce(F.col("s2_emp"), F.lit(0).cast("long"))
    return j.select("target", "year", "panel_emp", s1.alias("s1_emp"), s2.alias("s2_emp"),
                    (F.lit(1.0) - ratio(s2, s1)).alias("lost_share"))


def unmatched_sectors(panel_detail: DataFrame, labor_factors: DataFrame,
                      input_ratios: DataFrame) -> DataFrame:
    """Panel sectors outside S2, with the reason: no labor factor, or a factor
    but no input ratios."""
    keys = ["year", "naics"]
    lf = labor_factors.select(*keys).distinct().withColumn("has_lf", F.lit(True))
    ir = input_ratios.select(*keys).distinct().withColumn("has_ir", F.lit(True))
    j = panel_detail.join(lf, keys, "left").join(ir, keys, "left")
    reason = F.when(F.col("has_lf").isNull(), "no_labor_factor").otherwise("no_input_ratios")
    return (j.where(F.col("has_lf").isNull() | F.col("has_ir").isNull())
            .select("target", "year", "naics", reason.alias("reason"), "tot_emp"))


def remap_input_ratio_keys(input_ratios: DataFrame, labels: DataFrame) -> DataFrame:
    """Input ratios keyed by survey sector code: the raw key's extracted code,
    remapped to sector ranges; when several keys give one year and code, the
    key with the smallest label ordinal wins (unlisted keys after, by text)."""
    ordinals = labels.select(F.col("Key").alias("raw_key"), "ordinal")
    coded = (input_ratios.withColumnRenamed("naics", "raw_key")
             .withColumn("naics", remap_codes(extract_code(F.col("raw_key"))))
             .where(F.col("naics").isNotNull())
             .join(ordinals, "raw_key", "left"))
    rank = F.struct(F.col("ordinal").isNull().alias("unlisted"), F.col("ordinal"), F.col("raw_key"))
    cols = ["top_coe", "ii_coe", "gos_coe", "enepsi_coe"]
    first = F.min_by(F.struct(*cols), rank)
    return (coded.groupBy("year", "naics").agg(first.alias("f"))
            .select("year", "naics", *[F.col("f." + c).alias(c) for c in cols]))



COST_AGGREGATE_METHOD_SQL = """
WITH panel AS (""" + WAGE_PANEL_DETAIL_SQL + """),
annual AS (
  SELECT target, year,
         CASE WHEN count(a_mean) = count(*) THEN CAST(sum(payroll) AS DOUBLE) / nullif(sum(tot_emp), 0) END
           AS mean_wage
  FROM panel GROUP BY target, year
),
mult AS (SELECT * FROM (""" + COMPENSATION_MULTIPLIER_SQL + """) WHERE "group" = '0004410000'),
use AS (""" + USE_TABLE_RATIOS_SQL + """)
SELECT a.target, a.year,
       a.mean_wage * m.salary_to_total_compensation * (1 + u.ti_coe + u.gos_coe + u.top_coe) / 12 AS car
FROM annual a JOIN mult m USING (year) JOIN use u USING (year)
"""

COST_SECTOR_METHOD_SQL = """
WITH panel AS (""" + WAGE_PANEL_DETAIL_SQL + """),
lf AS (SELECT * FROM (""" + LABOR_COST_FACTORS_SQL + """)
       WHERE path = 'va/current/components_of_value_added.xlsx'),
ir AS (""" + INPUT_COST_RATIOS_SQL + """),
s1 AS (
  SELECT p.target, p.year, p.naics, p.tot_emp, p.payroll, p.a_mean, lf.l_w,
         ir.naics IS NOT NULL AS in_s2, ir.gos_coe, ir.top_coe, ir.enepsi_coe
  FROM panel p JOIN lf USING (year, naics) LEFT JOIN ir USING (year, naics)
), t AS (
  SELECT *, CASE WHEN in_s2 AND a_mean IS NOT NULL THEN
              CAST(payroll AS DOUBLE) * l_w * (1 + gos_coe + CASE WHEN top_coe < 0 THEN 0 ELSE top_coe END + enepsi_coe)
            END AS term
  FROM s1
)
SELECT target, year,
       CASE WHEN count(*) FILTER (WHERE in_s2) = count(term) FILTER (WHERE in_s2)
            THEN sum(term) FILTER (WHERE in_s2) / nullif(sum(tot_emp), 0) / 12 END AS jbsc
FROM t GROUP BY target, year HAVING count(*) FILTER (WHERE in_s2) > 0
"""

COMPARE_COST_METHODS_SQL = """
SELECT target, year, CAST(round_even(car, 0) AS BIGINT) AS car, CAST(round_even(jbsc, 0) AS BIGINT) AS jbsc
FROM (""" + COST_AGGREGATE_METHOD_SQL + """) JOIN (""" + COST_SECTOR_METHOD_SQL + """) USING (target, year)
"""

COST_YEAR_OVER_YEAR_SQL = """
WITH a AS (""" + COST_AGGREGATE_METHOD_SQL + """),
l AS (
  SELECT target, year, car, lag(year) OVER w AS prev_year, lag(car) OVER w AS prev_car
  FROM a WINDOW w AS (PARTITION BY target ORDER BY year)
)
SELECT target, year, car, prev_year, car / nullif(prev_car, 0) - 1 AS change FROM l
"""

OCCUPATION_COST_RANKING_SQL = """
SELECT year, CAST(rank AS INTEGER) AS rank, target, car FROM (
  SELECT year, target, car, row_number() OVER (PARTITION BY year ORDER BY car DESC, target ASC) AS rank
  FROM (""" + COST_AGGREGATE_METHOD_SQL + """) WHERE car IS NOT NULL
) WHERE rank <= 10
"""

_SECTOR_TERMS_SQL = """
WITH panel AS (""" + WAGE_PANEL_DETAIL_SQL + """),
lf AS (SELECT * FROM (""" + LABOR_COST_FACTORS_SQL + """)
       WHERE path = 'va/current/components_of_value_added.xlsx'),
ir AS (""" + INPUT_COST_RATIOS_SQL + """)
SELECT p.target, p.year, p.naics, p.tot_emp, ir.naics IS NOT NULL AS in_s2,
       CASE WHEN ir.naics IS NOT NULL AND p.a_mean IS NOT NULL THEN
         CAST(p.payroll AS DOUBLE) * lf.l_w
         * (1 + ir.gos_coe + CASE WHEN ir.top_coe < 0 THEN 0 ELSE ir.top_coe END + ir.enepsi_coe) END AS term
FROM panel p JOIN lf USING (year, naics) LEFT JOIN ir USING (year, naics)
"""

METHOD_B_COVERAGE_SQL = """
WITH panel AS (""" + WAGE_PANEL_DETAIL_SQL + """),
pe AS (SELECT target, year, sum(tot_emp) AS panel_emp FROM panel GROUP BY target, year),
s AS (SELECT target, year, sum(tot_emp) AS s1_emp, sum(CASE WHEN in_s2 THEN tot_emp ELSE 0 END) AS s2_emp
      FROM (""" + _SECTOR_TERMS_SQL + """) GROUP BY target, year)
SELECT target, year, CAST(panel_emp AS BIGINT) AS panel_emp, CAST(coalesce(s1_emp, 0) AS BIGINT) AS s1_emp,
       CAST(coalesce(s2_emp, 0) AS BIGINT) AS s2_emp,
       1 - CAST(coalesce(s2_emp, 0) AS DOUBLE) / nullif(coalesce(s1_emp, 0), 0) AS lost_share
FROM pe LEFT JOIN s USING (target, year)
"""

SECTOR_COST_BREAKDOWN_SQL = """
WITH t AS (SELECT target, year, naics, tot_emp, term / 12 AS sector_cost FROM (""" + _SECTOR_TERMS_SQL + """)
           WHERE in_s2),
s AS (SELECT target, year, sum(sector_cost) AS total, count(sector_cost) = count(*) AS complete
      FROM t GROUP BY target, year)
SELECT t.target, t.year, t.naics, t.tot_emp, t.sector_cost,
       CASE WHEN s.complete THEN t.sector_cost / nullif(s.total, 0) END AS share
FROM t JOIN s USING (target, year)
"""

COST_SECTOR_METHOD_REMAPPED_SQL = """
WITH panel AS (""" + WAGE_PANEL_DETAIL_SQL + """),
lf AS (SELECT * FROM (""" + LABOR_COST_FACTORS_SQL + """)
       WHERE path = 'va/current/components_of_value_added.xlsx'),
raw AS (""" + INPUT_COST_RATIOS_SQL + """),
coded AS (
  SELECT r.*, CASE c WHEN '31' THEN '31-33' WHEN '44' THEN '44-45' WHEN '48' THEN '48-49' ELSE c END AS code,
         l.ordinal
  FROM (SELECT *, nullif(regexp_extract(naics, '[0-9]+-?[0-9]+'), '') AS c FROM raw) r
  LEFT JOIN industry_labels l ON l.Key = r.naics
  WHERE c IS NOT NULL
),
ir AS (
  SELECT year, code AS naics,
         arg_min(gos_coe, (ordinal IS NULL, ordinal, naics)) AS gos_coe,
         arg_min(top_coe, (ordinal IS NULL, ordinal, naics)) AS top_coe,
         arg_min(enepsi_coe, (ordinal IS NULL, ordinal, naics)) AS enepsi_coe
  FROM coded GROUP BY year, code
),
t AS (
  SELECT p.target, p.year, p.tot_emp, ir.naics IS NOT NULL AS in_s2,
         CASE WHEN ir.naics IS NOT NULL AND p.a_mean IS NOT NULL THEN
           CAST(p.payroll AS DOUBLE) * lf.l_w
           * (1 + ir.gos_coe + CASE WHEN ir.top_coe < 0 THEN 0 ELSE ir.top_coe END + ir.enepsi_coe) END AS term
  FROM panel p JOIN lf USING (year, naics) LEFT JOIN ir USING (year, naics)
)
SELECT target, year,
       CASE WHEN count(*) FILTER (WHERE in_s2) = count(term) FILTER (WHERE in_s2)
            THEN sum(term) FILTER (WHERE in_s2) / nullif(sum(tot_emp), 0) / 12 END AS jbsc
FROM t GROUP BY target, year HAVING count(*) FILTER (WHERE in_s2) > 0
"""

_AREA_A_SQL = """
WITH panel AS (
  SELECT area, target, year, naics, sum(tot_emp) AS tot_emp, sum(tot_emp * a_mean) AS payroll,
         CASE WHEN sum(tot_emp) = 0 THEN NULL ELSE CAST(sum(tot_emp * a_mean) AS DOUBLE) / sum(tot_emp) END AS a_mean
  FROM (SELECT c.target, o.* FROM (""" + WAGE_OBSERVATIONS_SQL + """) o JOIN (""" + OCCUPATION_CODE_SET_SQL + """) c
        USING (occ_code)
        WHERE o.year IS NOT NULL AND o.occ_title IS NOT NULL AND o.naics IS NOT NULL
          AND o.tot_emp IS NOT NULL AND o.a_mean IS NOT NULL)
  GROUP BY area, target, year, naics
),
annual AS (
  SELECT area, target, year,
         CASE WHEN count(a_mean) = count(*) THEN CAST(sum(payroll) AS DOUBLE) / nullif(sum(tot_emp), 0) END
           AS mean_wage
  FROM panel GROUP BY area, target, year
),
mult AS (SELECT * FROM (""" + COMPENSATION_MULTIPLIER_SQL + """) WHERE "group" = '0004410000'),
use AS (""" + USE_TABLE_RATIOS_SQL + """)
SELECT a.area, a.target, a.year,
       a.mean_wage * m.salary_to_total_compensation * (1 + u.ti_coe + u.gos_coe + u.top_coe) / 12 AS car
FROM annual a JOIN mult m USING (year) JOIN use u USING (year)
"""

AREA_COST_SPREAD_SQL = """
SELECT target, year, count(*) AS n_areas, min(car) AS min_car, max(car) AS max_car,
       max(car) / nullif(min(car), 0) AS ratio
FROM (""" + _AREA_A_SQL + """) WHERE car IS NOT NULL GROUP BY target, year
"""

COST_BY_AREA_SQL = """
WITH panel AS (
  SELECT area, target, year, naics, sum(tot_emp) AS tot_emp, sum(tot_emp * a_mean) AS payroll,
         CASE WHEN sum(tot_emp) = 0 THEN NULL ELSE CAST(sum(tot_emp * a_mean) AS DOUBLE) / sum(tot_emp) END AS a_mean
  FROM (SELECT c.target, o.* FROM (""" + WAGE_OBSERVATIONS_SQL + """) o JOIN (""" + OCCUPATION_CODE_SET_SQL + """) c
        USING (occ_code)
        WHERE o.year IS NOT NULL AND o.occ_title IS NOT NULL AND o.naics IS NOT NULL
          AND o.tot_emp IS NOT NULL AND o.a_mean IS NOT NULL)
  GROUP BY area, target, year, naics
),
a AS (""" + _AREA_A_SQL + """),
lf AS (SELECT * FROM (""" + LABOR_COST_FACTORS_SQL + """)
       WHERE path = 'va/current/components_of_value_added.xlsx'),
ir AS (""" + INPUT_COST_RATIOS_SQL + """),
t AS (
  SELECT p.area, p.target, p.year, p.tot_emp, ir.naics IS NOT NULL AS in_s2,
         CASE WHEN ir.naics IS NOT NULL AND p.a_mean IS NOT NULL THEN
           CAST(p.payroll AS DOUBLE) * lf.l_w
           * (1 + ir.gos_coe + CASE WHEN ir.top_coe < 0 THEN 0 ELSE ir.top_coe END + ir.enepsi_coe) END AS term
  FROM panel p JOIN lf USING (year, naics) LEFT JOIN ir USING (year, naics)
),
b AS (
  SELECT area, target, year,
         CASE WHEN count(*) FILTER (WHERE in_s2) = count(term) FILTER (WHERE in_s2)
              THEN sum(term) FILTER (WHERE in_s2) / nullif(sum(tot_emp), 0) / 12 END AS jbsc
  FROM t GROUP BY area, target, year HAVING count(*) FILTER (WHERE in_s2) > 0
)
SELECT area, target, year, CAST(round_even(car, 0) AS BIGINT) AS car, CAST(round_even(jbsc, 0) AS BIGINT) AS jbsc
FROM a JOIN b USING (area, target, year)
"""

SECTOR_FACTOR_SENSITIVITY_SQL = """
WITH panel AS (""" + WAGE_PANEL_DETAIL_SQL + """),
lf AS (""" + LABOR_COST_FACTORS_SQL + """),
ir AS (""" + INPUT_COST_RATIOS_SQL + """),
t AS (
  SELECT lf.path, p.target, p.year, p.tot_emp, ir.naics IS NOT NULL AS in_s2,
         CASE WHEN ir.naics IS NOT NULL AND p.a_mean IS NOT NULL THEN
           CAST(p.payroll AS DOUBLE) * lf.l_w
           * (1 + ir.gos_coe + CASE WHEN ir.top_coe < 0 THEN 0 ELSE ir.top_coe END + ir.enepsi_coe) END AS term
  FROM panel p JOIN lf USING (year, naics) LEFT JOIN ir USING (year, naics)
)
SELECT path, target, year,
       CASE WHEN count(*) FILTER (WHERE in_s2) = count(term) FILTER (WHERE in_s2)
            THEN sum(term) FILTER (WHERE in_s2) / nullif(sum(tot_emp), 0) / 12 END AS jbsc
FROM t GROUP BY path, target, year HAVING count(*) FILTER (WHERE in_s2) > 0
"""

MULTIPLIER_GROUP_CHOICE_SQL = """
WITH panel AS (""" + WAGE_PANEL_DETAIL_SQL + """),
annual AS (
  SELECT target, year,
         CASE WHEN count(a_mean) = count(*) THEN CAST(sum(payroll) AS DOUBLE) / nullif(sum(tot_emp), 0) END
           AS mean_wage
  FROM panel GROUP BY target, year
),
mult AS (""" + COMPENSATION_MULTIPLIER_SQL + """),
use AS (""" + USE_TABLE_RATIOS_SQL + """)
SELECT m."group", a.target, a.year,
       a.mean_wage * m.salary_to_total_compensation * (1 + u.ti_coe + u.gos_coe + u.top_coe) / 12 AS car
FROM annual a JOIN mult m USING (year) JOIN use u USING (year)
"""
