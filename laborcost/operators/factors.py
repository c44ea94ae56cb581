"""Factor tables: compensation multiplier, use-table ratios, input cost ratios,
industry crosswalk and labor cost factors.

All of them are small aggregates of the raw inputs. Measures are picked with
conditional aggregates over a fixed label list, and each picked measure also
carries its count: a count above one fails the job, a count of zero means the
measure is absent, which is kept apart from a measure present with a null.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost import schemas
from laborcost.functions import (
    checked, clean_label, extract_code, parse_decimal_strict, parse_integer_strict,
    ratio, remap_codes,
)
from laborcost.sources.responses import (
    CHOSEN_RESPONSES_SQL, RECORD_PAYLOAD_SCAN_SQL, SERIES_PAYLOAD_SCAN_SQL, chosen_responses,
    record_payload_scan, series_payload_scan,
)
from laborcost.sources.sheets import component_panel


def _alias(label: str) -> str:
    return "m_" + "".join(ch if ch.isalnum() else "_" for ch in label.lower())


# ---------------------------------------------------------------- multiplier

def chosen_series_observations(responses: DataFrame) -> DataFrame:
    return series_payload_scan(chosen_responses(responses, ["series"]))


def series_parts(series_id: Column) -> tuple[Column, Column]:
    """Component digit and ten-character group of an id 'CMU20' + digit + group + 'D'."""
    return F.substring(series_id, 6, 1), F.substring(series_id, 7, 10)


def compensation_multiplier(observations: DataFrame, periods: list[str] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """(mean wages + mean benefits) / mean wages per series group and year (and ``by``), for
    groups and years where both series have observations. Only the wage
    (component 2) and benefit (component 3) series are parsed."""
    pattern = r"^CMU20[23].{10}D$"
    obs = observations.where(F.col("series_id").rlike(pattern))
    if periods is not None:
        obs = obs.where(F.col("period").isin(periods))
    comp, group = series_parts(F.col("series_id"))
    value = parse_decimal_strict(F.col("value"), "series value")
    obs = obs.select(*by, group.alias("group"), "year", comp.alias("comp"), value.alias("v"))
    per_year = (obs.groupBy(*by, "group", "year")
                .agg(F.avg(F.when(F.col("comp") == "2", F.col("v"))).alias("w"),
                     F.avg(F.when(F.col("comp") == "3", F.col("v"))).alias("b"),
                     F.count(F.when(F.col("comp") == "2", 1)).alias("nw"),
                     F.count(F.when(F.col("comp") == "3", 1)).alias("nb")))
    return (per_year.where((F.col("nw") > 0) & (F.col("nb") > 0))
            .select(*by, "group", "year",
                    ratio(F.col("w") + F.col("b"), F.col("w")).alias("salary_to_total_compensation")))


def multiplier_for_group(multiplier: DataFrame, group: str = schemas.HEADLINE_GROUP) -> DataFrame:
    return multiplier.where(F.col("group") == group).drop("group")


# ---------------------------------------------------------------- use table

def chosen_records(responses: DataFrame, source: str) -> DataFrame:
    return record_payload_scan(chosen_responses(responses, [source])).where(F.col("source") == source)


def use_ratios_by_industry(records: DataFrame, industry: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Intermediate inputs, surplus and other production taxes over compensation
    per industry column and year (and ``by``). Values of the four labels must be integer
    text; a label twice in one year fails the job; no zero fill."""
    labels = schemas.USE_TABLE_LABELS
    rec = records.where(F.col("label").isin(labels))
    if industry is not None:
        rec = rec.where(F.col("industry") == industry)
    value = parse_integer_strict(F.col("data_value"), "use-table value")
    aggs = []
    for lab in labels:
        hit = F.col("label") == lab
        aggs += [F.max(F.when(hit, value)).alias(_alias(lab)),
                 F.count(F.when(hit, 1)).alias("n_" + _alias(lab))]
    per_year = rec.groupBy(*by, "industry", "year").agg(*aggs)
    unique = reduce(and_, [F.col("n_" + _alias(lab)) <= 1 for lab in labels])
    year = checked(F.col("year"), unique, F.concat(
        F.lit("use-table label repeated in year "), F.col("year").cast("string"),
        F.lit(" industry "), F.col("industry")))
    ti, coe, gos, top = (F.col(_alias(lab)) for lab in labels)
    return per_year.select(*by, "industry", year.alias("year"), ratio(ti, coe).alias("ti_coe"),
                           ratio(gos, coe).alias("gos_coe"), ratio(top, coe).alias("top_coe"))


def use_table_ratios(records: DataFrame, industry: str = schemas.USE_TABLE_INDUSTRY, by: tuple[str, ...] = ()) -> DataFrame:
    """Use-table ratios of one industry column per year (and ``by``)."""
    return use_ratios_by_industry(records, industry, by).drop("industry")


# ---------------------------------------------------------------- accounts

def account_measures(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per year and industry of the accounts (and ``by``): each of the eight labels' value
    (absent counts 0), its presence, and whether a present value is null.
    A label twice fails the job."""
    labels = schemas.ACCOUNTS_LABELS
    rec = records.where(F.col("label").isin(labels))
    value = parse_decimal_strict(F.col("data_value"), "accounts value")
    aggs = []
    for lab in labels:
        hit = F.col("label") == lab
        a = _alias(lab)
        aggs += [F.max(F.when(hit, value)).alias(a), F.count(F.when(hit, 1)).alias("n_" + a),
                 F.count(F.when(hit & F.col("data_value").isNotNull(), 1)).alias("nn_" + a)]
    agg = rec.groupBy(*by, F.col("year"), F.col("industry").alias("naics")).agg(*aggs)
    def once(value: Column) -> Column:
        """The check is inside every value, as a filter on any of them may run first."""
        return checked(value, reduce(and_, [F.col("n_" + _alias(lab)) <= 1 for lab in labels]),
                       F.concat(F.lit("accounts label repeated in year "),
                                F.col("year").cast("string"), F.lit(" industry "), F.col("naics")))
    has_null = reduce(or_, [(F.col("n_" + _alias(lab)) == 1) & (F.col("nn_" + _alias(lab)) == 0)
                            for lab in labels])
    absent = F.array_compact(F.array(*[F.when(F.col("n_" + _alias(lab)) == 0, F.lit(lab))
                                       for lab in sorted(labels)]))
    filled = {_alias(lab): F.when(F.col("n_" + _alias(lab)) == 0, F.lit(0.0)).otherwise(F.col(_alias(lab)))
              for lab in labels}
    return agg.select(*by, "year", once(F.col("naics")).alias("naics"), once(has_null).alias("has_null"), absent.alias("absent"),
                      *[once(v).alias(k) for k, v in filled.items()])


def input_cost_ratios(measures: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Net taxes, intermediate inputs, surplus and energy plus purchased services,
    each over compensation, per year and raw industry key (and ``by``). A year and industry
    with a present but null measure is dropped; compensation 0 gives nulls."""
    a = {lab: F.col(_alias(lab)) for lab in schemas.ACCOUNTS_LABELS}
    coe = a["Compensation of employees"]
    return (measures.where(~F.col("has_null"))
            .select(*by, "year", "naics",
                    ratio(a["Taxes on production and imports less subsidies"], coe).alias("top_coe"),
                    ratio(a["Intermediate inputs"], coe).alias("ii_coe"),
                    ratio(a["Gross operating surplus"], coe).alias("gos_coe"),
                    ratio(a["Energy inputs"] + a["Purchased-services inputs"], coe).alias("enepsi_coe")))


def negative_tax_rows(measures: DataFrame) -> DataFrame:
    taxes = F.col(_alias("Taxes on production and imports less subsidies"))
    return (measures.where(~F.col("has_null") & (taxes < 0))
            .select("year", "naics", taxes.alias("taxes")))


# ---------------------------------------------------------------- labor factors

def labeled_codes(labels: DataFrame) -> DataFrame:
    """Industry labels with their extracted code; keys without a code dropped."""
    return (labels.select(extract_code(F.col("Key")).alias("naics"), F.col("Key").alias("key"),
                          clean_label(F.col("Desc")).alias("industry"), "ordinal")
            .where(F.col("naics").isNotNull()))


def industry_crosswalk(labels: DataFrame) -> DataFrame:
    """One row per extracted code: the label with the smallest ordinal."""
    first = F.min_by(F.struct("industry", "key", "ordinal"), "ordinal")
    return (labeled_codes(labels).groupBy("naics").agg(first.alias("f"))
            .select("naics", "f.industry", "f.key", "f.ordinal"))


def labor_cost_factors(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compensation over wages per workbook, industry row and year, for rows that
    match a crosswalk label and have all five measures; codes remapped to the
    survey's sector ranges."""
    labels = schemas.VALUE_ADDED_LABELS
    wide = (panel.where(F.col("measure").isin(labels))
            .groupBy("path", "row", "industry", "year")
            .agg(*[F.max(F.when(F.col("measure") == lab, F.col("value"))).alias(_alias(lab))
                   for lab in labels]))
    complete = wide.where(reduce(and_, [F.col(_alias(lab)).isNotNull() for lab in labels]))
    joined = complete.join(crosswalk.select("industry", "naics"), "industry", "inner")
    return joined.select("path", "year", remap_codes(F.col("naics")).alias("naics"),
                         ratio(F.col(_alias("Compensation of employees")),
                               F.col(_alias("Wages and salaries"))).alias("l_w"))


def labor_factors_from_cells(cells: DataFrame, labels: DataFrame) -> DataFrame:
    return labor_cost_factors(component_panel(cells), industry_crosswalk(labels))





INDUSTRY_CROSSWALK_SQL = """
WITH k AS (
  SELECT regexp_extract(Key, '[0-9]+-?[0-9]+') AS naics, Key AS key,
         replace("Desc", ' (A,Q)', '') AS industry, ordinal
  FROM industry_labels
)
SELECT naics, arg_min(industry, ordinal) AS industry, arg_min(key, ordinal) AS key,
       min(ordinal) AS ordinal
FROM k WHERE naics <> '' GROUP BY naics
"""

COMPENSATION_MULTIPLIER_SQL = """
WITH obs AS (""" + SERIES_PAYLOAD_SCAN_SQL + """),
chosen AS (""" + CHOSEN_RESPONSES_SQL + """),
p AS (
  SELECT substr(series_id, 7, 10) AS grp, substr(series_id, 6, 1) AS comp, year,
         CAST(value AS DOUBLE) AS v
  FROM obs SEMI JOIN chosen USING (response_id)
  WHERE regexp_full_match(series_id, 'CMU20[23].{10}D')
), g AS (
  SELECT grp, year, avg(v) FILTER (WHERE comp = '2') AS w, avg(v) FILTER (WHERE comp = '3') AS b,
         count(*) FILTER (WHERE comp = '2') AS nw, count(*) FILTER (WHERE comp = '3') AS nb
  FROM p GROUP BY grp, year
)
SELECT grp AS "group", year, (w + b) / nullif(w, 0) AS salary_to_total_compensation
FROM g WHERE nw > 0 AND nb > 0
"""

CHOSEN_RECORDS_SQL = """
SELECT r.* FROM (""" + RECORD_PAYLOAD_SCAN_SQL + """) r
SEMI JOIN (""" + CHOSEN_RESPONSES_SQL + """) c USING (response_id)
"""

USE_TABLE_RATIOS_SQL = """
WITH f AS (
  SELECT year, label, CAST(data_value AS BIGINT) AS v FROM (""" + CHOSEN_RECORDS_SQL + """)
  WHERE source = 'use_table' AND industry = '5415'
    AND label IN ('Total Intermediate', 'Compensation of employees', 'Gross operating surplus',
                  'Other taxes on production')
), p AS (
  SELECT year,
         max(v) FILTER (WHERE label = 'Total Intermediate') AS ti,
         max(v) FILTER (WHERE label = 'Compensation of employees') AS coe,
         max(v) FILTER (WHERE label = 'Gross operating surplus') AS gos,
         max(v) FILTER (WHERE label = 'Other taxes on production') AS top
  FROM f GROUP BY year
)
SELECT year, CAST(ti AS DOUBLE) / nullif(coe, 0) AS ti_coe, CAST(gos AS DOUBLE) / nullif(coe, 0) AS gos_coe,
       CAST(top AS DOUBLE) / nullif(coe, 0) AS top_coe
FROM p
"""


def _measure(label: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE label = '{label}') = 0 THEN 0.0 "
            f"ELSE max(v) FILTER (WHERE label = '{label}') END")


INPUT_COST_RATIOS_SQL = """
WITH f AS (
  SELECT year, industry AS naics, label, CAST(data_value AS DOUBLE) AS v FROM (""" + CHOSEN_RECORDS_SQL + """)
  WHERE source = 'accounts' AND label IN ('Compensation of employees', 'Energy inputs',
    'Gross operating surplus', 'Intermediate inputs', 'Materials inputs', 'Purchased-services inputs',
    'Taxes on production and imports less subsidies', 'Value added')
), p AS (
  SELECT year, naics, bool_or(v IS NULL) AS has_null,
         """ + _measure("Compensation of employees") + """ AS coe,
         """ + _measure("Energy inputs") + """ AS ene,
         """ + _measure("Gross operating surplus") + """ AS gos,
         """ + _measure("Intermediate inputs") + """ AS ii,
         """ + _measure("Purchased-services inputs") + """ AS psi,
         """ + _measure("Taxes on production and imports less subsidies") + """ AS top
  FROM f GROUP BY year, naics
)
SELECT year, naics, top / nullif(coe, 0) AS top_coe, ii / nullif(coe, 0) AS ii_coe,
       gos / nullif(coe, 0) AS gos_coe, (ene + psi) / nullif(coe, 0) AS enepsi_coe
FROM p WHERE NOT has_null
"""

LABOR_COST_FACTORS_SQL = r"""
WITH books AS (
  SELECT DISTINCT path FROM sheet_cells WHERE sheet_idx = 1 AND sheet = 'Contents'
), lookup AS (
  SELECT c.path, regexp_replace(c.text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS measure, c.row - 3 AS sheet_idx
  FROM sheet_cells c SEMI JOIN books USING (path)
  WHERE c.sheet_idx = 1 AND c.col = 3 AND c.row BETWEEN 5 AND 17 AND c.text IS NOT NULL
), ind AS (
  SELECT c.path, c.row, regexp_replace(c.text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS industry
  FROM sheet_cells c SEMI JOIN books USING (path)
  WHERE c.sheet_idx = 2 AND c.col = 2 AND c.row BETWEEN 11 AND 96 AND c.text IS NOT NULL
), grid AS (
  SELECT i.path, i.row, i.industry, l.measure, l.sheet_idx, y.year
  FROM ind i JOIN lookup l USING (path) CROSS JOIN (SELECT range AS year FROM range(2008, 2020)) y
), panel AS (
  SELECT g.path, g.row, g.industry, g.year, g.measure, v.number AS value
  FROM grid g LEFT JOIN sheet_cells v
    ON v.path = g.path AND v.sheet_idx = g.sheet_idx AND v.row = g.row AND v.col = g.year - 2008 + 14
), wide AS (
  SELECT path, row, industry, year,
         max(value) FILTER (WHERE measure = 'Wages and salaries') AS w,
         max(value) FILTER (WHERE measure = 'Compensation of employees') AS c,
         max(value) FILTER (WHERE measure = 'Value Added') AS va,
         max(value) FILTER (WHERE measure = 'Gross operating surplus') AS gos,
         max(value) FILTER (WHERE measure = 'Taxes on production and imports, less subsidies') AS tx
  FROM panel GROUP BY path, row, industry, year
), xw AS (""" + INDUSTRY_CROSSWALK_SQL + r""")
SELECT wide.path, wide.year,
       CASE xw.naics WHEN '31' THEN '31-33' WHEN '44' THEN '44-45' WHEN '48' THEN '48-49' ELSE xw.naics END AS naics,
       c / nullif(w, 0) AS l_w
FROM wide JOIN xw USING (industry)
WHERE w IS NOT NULL AND c IS NOT NULL AND va IS NOT NULL AND gos IS NOT NULL AND tx IS NOT NULL
"""
