"""Data-quality reports and diagnostics around the estimate.

They explain why rows are lost or changed on the way to the estimate: which
files are read, which cells are suppressed, which sectors or labels fail to
match, and how factors move between releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborcost import schemas
from laborcost.functions import decimal_or_null, ratio, strip_space
from laborcost.operators import costs, factors, wages
from laborcost.sources import sheets
from laborcost.operators.factors import (
    CHOSEN_RECORDS_SQL, INDUSTRY_CROSSWALK_SQL, INPUT_COST_RATIOS_SQL, LABOR_COST_FACTORS_SQL,
)
from laborcost.operators.wages import (
    CELL_TEXT_SQL, CURRENT_ROWS_SQL, OCCUPATION_CODE_SET_SQL, PARSE_CELL_SQL, WAGE_OBSERVATIONS_SQL, WAGE_PANEL_DETAIL_SQL,
)
from laborcost.sources.responses import CHOSEN_RESPONSES_SQL, SERIES_PAYLOAD_SCAN_SQL
from laborcost.sources.sheets import SHEET_INDEX_LOOKUP_SQL
from laborcost.sources.survey_files import FILE_SET_SCAN_SQL, current_survey_rows, is_survey_file

COPY_KEYS = ["path", "ingested_at", "sheet_idx", "row"]


# ---------------------------------------------------------------- survey files

def delivery_report(wage_rows: DataFrame) -> DataFrame:
    """Per path: whether it is read, its deliveries, the row count of the latest
    delivery, and the rows repeating an earlier row. Rows equal in path,
    delivery time, sheet and row are copies of each other, so copies are
    counted on those keys; each aggregation shrinks the data before the next."""
    copies = wage_rows.groupBy(*COPY_KEYS).agg(F.count(F.lit(1)).alias("n"))
    per_delivery = (copies.groupBy("path", "ingested_at")
                    .agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeats")))
    per_path = (per_delivery.groupBy("path")
                .agg(F.count(F.lit(1)).cast("int").alias("deliveries"),
                     F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"),
                     F.max_by("rows", "ingested_at").alias("latest_rows"),
                     F.sum("repeats").alias("repeats")))
    return (per_path.select("path", is_survey_file(F.col("path")).alias("selected"), "deliveries", "first_at", "last_at", "latest_rows", "repeats"))


def repeated_observation_counts(wage_rows: DataFrame) -> DataFrame:
    """Per survey year: current rows outside public administration, the
    observations they give, and the number removed as repeats.

    Most observations are unlike all others, so counting them before the shuffle would only
    fill the memory of the tasks that read the survey. They are dealt out first."""
    keys = wages.OBSERVATION_COLUMNS
    parsed = wages.parse_observations(current_survey_rows(wage_rows)).select(*keys)
    copies = parsed.repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return (copies.groupBy("year").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_obs"))
            .withColumn("removed", F.col("n_rows") - F.col("n_obs")))


def suppression_rates(wage_rows: DataFrame) -> DataFrame:
    """Per year and sector: detailed-occupation rows and how many have an
    unreadable headcount, an unreadable wage, or both readable."""
    rows = current_survey_rows(wage_rows).where(F.col("o_group") == "detailed")
    parsed = wages.parse_observations(rows)
    e, w = F.col("tot_emp").isNull(), F.col("a_mean").isNull()
    return (parsed.groupBy("year", "naics")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(e, 1)).alias("emp_null"),
                 F.count(F.when(w, 1)).alias("wage_null"),
                 F.count(F.when(~e & ~w, 1)).alias("complete")))


QUARANTINE_REASONS = ["fractional_tot_emp", "fractional_a_mean", "null_naics", "bad_occ_code"]


def quarantine_reasons() -> dict:
    """Reasons a current survey row cannot be used as typed, as row tests."""
    def fractional(c: str):
        n = F.col(c).getField("number")
        return n.isNotNull() & (n != F.floor(n))
    return {
        "fractional_tot_emp": fractional("tot_emp"),
        "fractional_a_mean": fractional("a_mean"),
        "null_naics": F.col("naics").isNull(),
        "bad_occ_code": ~F.coalesce(F.col("occ_code").rlike(r"^[0-9]{2}-[0-9]{4}\z"), F.lit(False)),
    }


def quarantine_wage_rows(wage_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits current survey rows into (quarantined ``path, row, reason``, usable rows)."""
    rows = current_survey_rows(wage_rows)
    tests = quarantine_reasons()
    reasons = F.array_compact(F.array(*[F.when(t, F.lit(name)) for name, t in tests.items()]))
    flagged = rows.withColumn("reasons", reasons)
    quarantined = (flagged.where(F.size("reasons") > 0)
                   .select("path", "row", F.explode("reasons").alias("reason")).distinct())
    usable = flagged.where(F.size("reasons") == 0).drop("reasons")
    return quarantined, usable


# ---------------------------------------------------------------- occupations

def code_set_coverage(observations: DataFrame, code_set: DataFrame) -> DataFrame:
    """Per target and survey year: size of the code set, how many of its codes
    occur among that year's observations, and those observations' count and
    headcount. The survey years are a short list, held in one row and exploded
    onto each target through a scalar subquery."""
    n_codes = code_set.groupBy("target").agg(F.count(F.lit(1)).alias("n_codes"))
    years = observations.agg(F.array_sort(F.collect_set("year")).alias("years")).scalar()
    grid = n_codes.select("target", "n_codes", F.explode(years).alias("year"))
    hits = (observations.join(code_set, "occ_code", "inner")
            .groupBy("target", "year")
            .agg(F.count_distinct("occ_code").alias("codes_found"),
                 F.count(F.lit(1)).alias("n_obs"), F.sum("tot_emp").alias("tot_emp")))
    zero = F.lit(0).cast("long")
    return (grid.join(hits, ["target", "year"], "left")
            .select("target", "year", "n_codes",
                    F.coalesce("codes_found", zero).alias("codes_found"),
                    F.coalesce("n_obs", zero).alias("n_obs"),
                    F.coalesce("tot_emp", zero).alias("tot_emp")))


def crosswalk_codes(hybrid: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every non-null code in any crosswalk column."""
    h = hybrid.select(F.explode(F.array("oes19", "oes18", "soc10")).alias("occ_code"))
    lg = legacy.select(F.explode(F.array("oes10", "soc10", "soc00")).alias("occ_code"))
    return h.union(lg).where(F.col("occ_code").isNotNull()).distinct()


def unmapped_occupation_codes(wage_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Detailed occupation codes of the survey that no crosswalk column holds."""
    rows = current_survey_rows(wage_rows).where(F.col("o_group") == "detailed")
    obs = wages.parse_observations(rows).select(*wages.OBSERVATION_COLUMNS).distinct()
    known = crosswalk_codes(sheets.hybrid_crosswalk(cells), sheets.legacy_crosswalk(cells))
    return (obs.join(known, "occ_code", "left_anti")
            .groupBy("year", "occ_code")
            .agg(F.count(F.lit(1)).alias("n_obs"),
                 F.coalesce(F.sum("tot_emp"), F.lit(0).cast("long")).alias("tot_emp")))


def shared_codes_across_targets(code_set: DataFrame) -> DataFrame:
    """Codes in the code sets of two or more targets, with those targets."""
    return (code_set.groupBy("occ_code")
            .agg(F.count(F.lit(1)).cast("int").alias("n_targets"),
                 F.array_sort(F.collect_list("target")).alias("targets"))
            .where(F.col("n_targets") >= 2))


def sector_headcount_shares(panel: DataFrame) -> DataFrame:
    """Each sector's share of a target's headcount in a year (a handful of
    sectors per target and year, so the window groups stay small)."""
    total = F.sum("tot_emp").over(Window.partitionBy("target", "year"))
    return panel.select("target", "year", "naics", ratio(F.col("tot_emp"), total).alias("share"))


# ---------------------------------------------------------------- costs

def cost_year_over_year(car: DataFrame) -> DataFrame:
    """Change of the aggregate-method cost from the target's previous year with
    a row (one row per year per target, so each window group is a few rows)."""
    w = Window.partitionBy("target").orderBy("year")
    prev_year, prev_car = F.lag("year").over(w), F.lag("car").over(w)
    return (car.select("target", "year", "car", prev_year.alias("prev_year"), prev_car.alias("prev_car"))
            .select("target", "year", "car", "prev_year",
                    (ratio(F.col("car"), F.col("prev_car")) - 1).alias("change")))


def occupation_cost_ranking(car: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most costly targets per year. The rank filter lets Spark keep
    only the top rows of each year in every task before the shuffle."""
    w = Window.partitionBy("year").orderBy(F.col("car").desc(), F.col("target").asc())
    ranked = car.where(F.col("car").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", F.col("rank").cast("int"), "target", "car")


def area_cost_spread(car_by_area: DataFrame) -> DataFrame:
    """Spread of the aggregate-method cost across areas per target and year."""
    ok = car_by_area.where(F.col("car").isNotNull())
    return (ok.groupBy("target", "year")
            .agg(F.count(F.lit(1)).alias("n_areas"), F.min("car").alias("min_car"),
                 F.max("car").alias("max_car"))
            .withColumn("ratio", ratio(F.col("max_car"), F.col("min_car"))))


def cost_by_area(annual_by_area: DataFrame, panel_by_area: DataFrame, multiplier: DataFrame,
                 use_ratios: DataFrame, labor_factors: DataFrame, input_ratios: DataFrame) -> DataFrame:
    keys = ["area", "target", "year"]
    a = costs.cost_aggregate_method(annual_by_area, multiplier, use_ratios, keys)
    b = costs.cost_sector_method(panel_by_area, labor_factors, input_ratios, keys)
    return costs.compare_cost_methods(a, b, keys)


# ---------------------------------------------------------------- responses

def accounts_label_counts(records: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` most frequent labels of the accounts records."""
    counts = records.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("label").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("label").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "label", "n")


def accounts_fill_report(measures: DataFrame) -> DataFrame:
    """Per year and industry: labels filled with zero, whether a present label
    was null, and whether the row reaches the input ratios."""
    return measures.select("year", "naics", "absent", "has_null", (~F.col("has_null")).alias("kept"))


def series_annual_means(observations: DataFrame) -> DataFrame:
    """Per series and year: observations, values that are not numbers, and the
    mean of the others."""
    v = decimal_or_null(F.col("value"))
    return (observations.groupBy("series_id", "year")
            .agg(F.count(F.lit(1)).alias("n_obs"), F.count(F.when(v.isNull(), 1)).alias("n_bad"),
                 F.avg(v).alias("mean_value")))


def series_year_coverage(observations: DataFrame) -> DataFrame:
    """Per series group and year: wage and benefit observations, and whether both exist."""
    obs = observations.where(F.col("series_id").rlike(r"^CMU20[0-9].{10}D$"))
    comp, group = factors.series_parts(F.col("series_id"))
    return (obs.select(group.alias("group"), "year", comp.alias("comp"))
            .groupBy("group", "year")
            .agg(F.count(F.when(F.col("comp") == "2", 1)).alias("wage_obs"),
                 F.count(F.when(F.col("comp") == "3", 1)).alias("benefit_obs"))
            .withColumn("complete", (F.col("wage_obs") > 0) & (F.col("benefit_obs") > 0)))


def annual_period_check(observations: DataFrame) -> DataFrame:
    """Multiplier from all periods next to the one from quarters Q01-Q04 only,
    with the count of observations of other periods."""
    quarters = ["Q01", "Q02", "Q03", "Q04"]
    pooled = factors.compensation_multiplier(observations)
    quarterly = (factors.compensation_multiplier(observations, quarters)
                 .withColumnRenamed("salary_to_total_compensation", "quarters_only"))
    obs = observations.where(F.col("series_id").rlike(r"^CMU20[23].{10}D$"))
    _, group = factors.series_parts(F.col("series_id"))
    other = ~F.coalesce(F.col("period").isin(quarters), F.lit(False))
    n_annual = (obs.groupBy(group.alias("group"), "year")
                .agg(F.count(F.when(other, 1)).alias("n_annual")))
    return (pooled.join(quarterly, ["group", "year"], "left").join(n_annual, ["group", "year"], "left")
            .select("group", "year", F.col("salary_to_total_compensation").alias("pooled"),
                    "quarters_only", F.coalesce("n_annual", F.lit(0).cast("long")).alias("n_annual")))


# ---------------------------------------------------------------- workbooks and labels

def industry_code_collisions(labels: DataFrame) -> DataFrame:
    """Codes that several label keys yield: the winning key (smallest ordinal)
    and the losing keys in ordinal order."""
    coded = factors.labeled_codes(labels)
    keys = F.array_sort(F.collect_list(F.struct("ordinal", "key")))
    return (coded.groupBy("naics").agg(keys.alias("keys"))
            .where(F.size("keys") >= 2)
            .select("naics", F.col("keys")[0]["key"].alias("winner"),
                    F.transform(F.slice("keys", F.lit(2), F.size("keys")), lambda s: s["key"]).alias("losers"),
                    F.size("keys").cast("int").alias("n_keys")))


def unmatched_industries(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Workbook industry rows whose stripped name equals no crosswalk label."""
    names = factors.industry_crosswalk(labels).select("industry")
    return sheets.industry_rows(cells).join(names, "industry", "left_anti").select("path", "row", "industry")


def release_factor_drift(labor_factors: DataFrame, current: str = schemas.CURRENT_WORKBOOK) -> DataFrame:
    """Per year and sector: how many releases give a factor, their extremes, and
    the current release's value."""
    lf = labor_factors.where(F.col("l_w").isNotNull())
    return (lf.groupBy("year", "naics")
            .agg(F.count_distinct("path").alias("n_releases"), F.min("l_w").alias("min_l_w"),
                 F.max("l_w").alias("max_l_w"),
                 F.max(F.when(F.col("path") == current, F.col("l_w"))).alias("current_l_w")))


def workbook_suppression_report(cells: DataFrame) -> DataFrame:
    """Per workbook and measure: positions of the value block read by the factor
    job that hold text (withheld) or no cell (missing), and industry rows hit."""
    lookup = sheets.sheet_index_lookup(cells)
    years = F.sequence(F.lit(schemas.FIRST_YEAR), F.lit(schemas.LAST_YEAR))
    measures = lookup.groupBy("path").agg(F.collect_list(F.struct("measure", "sheet_idx")).alias("m"))
    rows = F.sequence(*(F.lit(r) for r in schemas.INDUSTRY_ROWS))
    grid = (measures.select("path", "m", F.explode(rows).alias("row"))
            .select("path", "row", F.explode("m").alias("m")).select("path", "row", "m", F.explode(years).alias("year"))
            .select("path", "row", "m.measure", "m.sheet_idx",
                    (F.col("year") - schemas.FIRST_YEAR + schemas.FIRST_YEAR_COL).alias("col")))
    last_col = schemas.FIRST_YEAR_COL + schemas.LAST_YEAR - schemas.FIRST_YEAR
    present = (cells.where(F.col("row").between(*schemas.INDUSTRY_ROWS)
                           & F.col("col").between(schemas.FIRST_YEAR_COL, last_col)
                           & (F.col("sheet_idx") >= 2))
               .groupBy("path", "sheet_idx", "row", "col")
               .agg(F.max(F.col("text").isNotNull()).alias("is_text")))
    j = grid.join(present, ["path", "sheet_idx", "row", "col"], "left")
    withheld, missing = F.coalesce("is_text", F.lit(False)), F.col("is_text").isNull()
    return (j.groupBy("path", "measure")
            .agg(F.count(F.when(withheld, 1)).alias("withheld"),
                 F.count(F.when(missing, 1)).alias("missing"),
                 F.count_distinct(F.when(withheld | missing, F.col("row"))).alias("rows_hit")))


def validate_workbook_layout(cells: DataFrame) -> DataFrame:
    """Per value-added workbook: whether its contents list, measure sheets,
    industry names and value block have the layout the factor job reads."""
    books = sheets.contents_workbooks(cells)
    first = schemas.CONTENTS_FIRST_LABEL_ROW
    last = first + schemas.CONTENTS_LABEL_COUNT - 1
    label_cells = cells.where((F.col("sheet_idx") == 1) & (F.col("col") == schemas.CONTENTS_LABEL_COL)
                              & F.col("row").between(first, last) & F.col("text").isNotNull())
    needed = F.array(*[F.lit(x) for x in schemas.VALUE_ADDED_LABELS])
    labels = (label_cells.groupBy("path")
              .agg(F.count(F.lit(1)).cast("int").alias("n_labels"),
                   F.collect_set(strip_space(F.col("text"))).alias("texts"))
              .select("path", "n_labels",
                      (F.size(F.array_except(needed, F.col("texts"))) == 0).alias("has_needed")))
    max_sheet = schemas.CONTENTS_LABEL_COUNT + 1
    measure_cells = cells.where(F.col("sheet_idx").between(2, max_sheet))
    n_sheets = (measure_cells.select("path", "sheet_idx").distinct()
                .groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("n_measure_sheets")))
    names = measure_cells.where((F.col("col") == schemas.INDUSTRY_COL)
                                & F.col("row").between(*schemas.INDUSTRY_ROWS) & F.col("text").isNotNull())
    per_sheet = (names.groupBy("path", "sheet_idx")
                 .agg(F.array_sort(F.collect_list(F.struct("row", "text"))).alias("names")))
    sheet_set = measure_cells.select("path", "sheet_idx").distinct()
    same = (sheet_set.join(per_sheet, ["path", "sheet_idx"], "left")
            .groupBy("path")
            .agg(F.count_distinct(F.coalesce("names", F.array())).alias("variants"),
                 F.max(F.when(F.col("sheet_idx") == 2, F.size("names"))).alias("n_industries"))
            .select("path", F.coalesce("n_industries", F.lit(0)).cast("int").alias("n_industries"),
                    (F.col("variants") == 1).alias("same_industries")))
    last_col = schemas.FIRST_YEAR_COL + schemas.LAST_YEAR - schemas.FIRST_YEAR
    withheld = (measure_cells.where(F.col("row").between(*schemas.INDUSTRY_ROWS)
                                    & F.col("col").between(schemas.FIRST_YEAR_COL, last_col)
                                    & F.col("text").isNotNull())
                .groupBy("path").agg(F.count(F.lit(1)).alias("withheld")))
    zero_i, zero_l = F.lit(0).cast("int"), F.lit(0).cast("long")
    return (books.join(labels, "path", "left").join(n_sheets, "path", "left")
            .join(same, "path", "left").join(withheld, "path", "left")
            .select("path", F.coalesce("n_labels", zero_i).alias("n_labels"),
                    F.coalesce("has_needed", F.lit(False)).alias("has_needed"),
                    F.coalesce("n_measure_sheets", zero_i).alias("n_measure_sheets"),
                    F.coalesce("n_industries", zero_i).alias("n_industries"),
                    F.coalesce("same_industries", F.lit(True)).alias("same_industries"),
                    F.coalesce("withheld", zero_l).alias("withheld")))


DELIVERY_REPORT_SQL = """
WITH c AS (
  SELECT path, ingested_at, sheet_idx, row, count(*) AS n FROM wage_rows GROUP BY ALL
), d AS (
  SELECT path, ingested_at, sum(n) AS rows, sum(n - 1) AS repeats FROM c GROUP BY ALL
), f AS (""" + FILE_SET_SCAN_SQL + """)
SELECT d.path, f.selected, CAST(count(*) AS INTEGER) AS deliveries, min(d.ingested_at) AS first_at,
       max(d.ingested_at) AS last_at, CAST(arg_max(d.rows, d.ingested_at) AS BIGINT) AS latest_rows,
       CAST(sum(d.repeats) AS BIGINT) AS repeats
FROM d JOIN f USING (path) GROUP BY d.path, f.selected
"""

_PARSED_CURRENT_SQL = """
SELECT c.*, """ + PARSE_CELL_SQL.format(c="c.tot_emp") + """ AS emp, """ + PARSE_CELL_SQL.format(c="c.a_mean") + """ AS wage
FROM (""" + CURRENT_ROWS_SQL + """) c WHERE c.naics IS DISTINCT FROM '99'
"""

REPEATED_OBSERVATION_COUNTS_SQL = """
WITH p AS (""" + _PARSED_CURRENT_SQL + """),
n AS (SELECT year, count(*) AS n_rows FROM p GROUP BY year),
o AS (SELECT year, count(*) AS n_obs FROM (SELECT DISTINCT area, year, occ_code, occ_title, naics, emp, wage FROM p)
      GROUP BY year)
SELECT year, n_rows, coalesce(n_obs, 0) AS n_obs, n_rows - coalesce(n_obs, 0) AS removed
FROM n LEFT JOIN o USING (year)
"""

SUPPRESSION_RATES_SQL = """
SELECT year, naics, count(*) AS n_rows, count(*) FILTER (WHERE emp IS NULL) AS emp_null,
       count(*) FILTER (WHERE wage IS NULL) AS wage_null,
       count(*) FILTER (WHERE emp IS NOT NULL AND wage IS NOT NULL) AS complete
FROM (""" + _PARSED_CURRENT_SQL + """) WHERE o_group = 'detailed' GROUP BY year, naics
"""

GLOBAL_WEIGHTED_MEAN_SQL = """
SELECT occ_code, count(*) AS n_rows,
       CASE WHEN count(tot_emp) = count(*) AND count(a_mean) = count(*) THEN CAST(sum(tot_emp) AS BIGINT) END
         AS tot_emp,
       CASE WHEN count(tot_emp) = count(*) AND count(a_mean) = count(*)
            THEN CAST(sum(tot_emp * a_mean) AS DOUBLE) / nullif(sum(tot_emp), 0) END AS mean_wage
FROM (""" + WAGE_OBSERVATIONS_SQL + """) GROUP BY occ_code
"""

ANNUAL_MEAN_WAGE_SQL = """
SELECT target, year, CAST(sum(tot_emp) AS BIGINT) AS tot_emp,
       CASE WHEN count(a_mean) = count(*) THEN CAST(sum(payroll) AS DOUBLE) / nullif(sum(tot_emp), 0) END
         AS mean_wage
FROM (""" + WAGE_PANEL_DETAIL_SQL + """) GROUP BY target, year
"""

INDUSTRY_CODE_COLLISIONS_SQL = """
WITH k AS (
  SELECT regexp_extract(Key, '[0-9]+-?[0-9]+') AS naics, Key AS key, ordinal FROM industry_labels
)
SELECT naics, arg_min(key, ordinal) AS winner,
       list(key ORDER BY ordinal)[2:] AS losers, CAST(count(*) AS INTEGER) AS n_keys
FROM k WHERE naics <> '' GROUP BY naics HAVING count(*) >= 2
"""

SHARED_CODES_ACROSS_TARGETS_SQL = """
SELECT occ_code, CAST(count(*) AS INTEGER) AS n_targets, list(target ORDER BY target) AS targets
FROM (""" + OCCUPATION_CODE_SET_SQL + """) GROUP BY occ_code HAVING count(*) >= 2
"""

SERIES_ANNUAL_MEANS_SQL = """
WITH obs AS (
  SELECT s.* FROM (""" + SERIES_PAYLOAD_SCAN_SQL + """) s SEMI JOIN (""" + CHOSEN_RESPONSES_SQL + """) c
  USING (response_id)
)
SELECT series_id, year, count(*) AS n_obs, count(*) FILTER (WHERE TRY_CAST(value AS DOUBLE) IS NULL) AS n_bad,
       avg(TRY_CAST(value AS DOUBLE)) AS mean_value
FROM obs GROUP BY series_id, year
"""

NEGATIVE_TAX_ROWS_SQL = """
WITH f AS (
  SELECT year, industry AS naics, label, CAST(data_value AS DOUBLE) AS v
  FROM (""" + CHOSEN_RECORDS_SQL + """) WHERE source = 'accounts' AND label IN ('Compensation of employees',
    'Energy inputs', 'Gross operating surplus', 'Intermediate inputs', 'Materials inputs',
    'Purchased-services inputs', 'Taxes on production and imports less subsidies', 'Value added')
), p AS (
  SELECT year, naics, bool_or(v IS NULL) AS has_null,
         CASE WHEN count(*) FILTER (WHERE label = 'Taxes on production and imports less subsidies') = 0 THEN 0.0
              ELSE max(v) FILTER (WHERE label = 'Taxes on production and imports less subsidies') END AS taxes
  FROM f GROUP BY year, naics
)
SELECT year, naics, taxes FROM p WHERE NOT has_null AND taxes < 0
"""

UNMATCHED_SECTORS_SQL = """
WITH panel AS (""" + WAGE_PANEL_DETAIL_SQL + """),
lf AS (SELECT DISTINCT year, naics FROM (""" + LABOR_COST_FACTORS_SQL + """)
       WHERE path = 'va/current/components_of_value_added.xlsx'),
ir AS (SELECT DISTINCT year, naics FROM (""" + INPUT_COST_RATIOS_SQL + """))
SELECT p.target, p.year, p.naics,
       CASE WHEN lf.naics IS NULL THEN 'no_labor_factor' ELSE 'no_input_ratios' END AS reason, p.tot_emp
FROM panel p LEFT JOIN lf USING (year, naics) LEFT JOIN ir USING (year, naics)
WHERE lf.naics IS NULL OR ir.naics IS NULL
"""

USE_RATIOS_ALL_INDUSTRIES_SQL = """
WITH f AS (
  SELECT industry, year, label, CAST(data_value AS BIGINT) AS v FROM (""" + CHOSEN_RECORDS_SQL + """)
  WHERE source = 'use_table' AND label IN ('Total Intermediate', 'Compensation of employees',
    'Gross operating surplus', 'Other taxes on production')
), p AS (
  SELECT industry, year,
         max(v) FILTER (WHERE label = 'Total Intermediate') AS ti,
         max(v) FILTER (WHERE label = 'Compensation of employees') AS coe,
         max(v) FILTER (WHERE label = 'Gross operating surplus') AS gos,
         max(v) FILTER (WHERE label = 'Other taxes on production') AS top
  FROM f GROUP BY industry, year
)
SELECT industry, year, CAST(ti AS DOUBLE) / nullif(coe, 0) AS ti_coe, CAST(gos AS DOUBLE) / nullif(coe, 0) AS gos_coe,
       CAST(top AS DOUBLE) / nullif(coe, 0) AS top_coe
FROM p
"""

SERIES_YEAR_COVERAGE_SQL = """
WITH obs AS (
  SELECT s.* FROM (""" + SERIES_PAYLOAD_SCAN_SQL + """) s SEMI JOIN (""" + CHOSEN_RESPONSES_SQL + """) c
  USING (response_id)
  WHERE regexp_full_match(series_id, 'CMU20[0-9].{10}D')
)
SELECT substr(series_id, 7, 10) AS "group", year,
       count(*) FILTER (WHERE substr(series_id, 6, 1) = '2') AS wage_obs,
       count(*) FILTER (WHERE substr(series_id, 6, 1) = '3') AS benefit_obs,
       count(*) FILTER (WHERE substr(series_id, 6, 1) = '2') > 0
         AND count(*) FILTER (WHERE substr(series_id, 6, 1) = '3') > 0 AS complete
FROM obs GROUP BY ALL
"""

SECTOR_HEADCOUNT_SHARES_SQL = """
SELECT target, year, naics,
       CAST(tot_emp AS DOUBLE) / nullif(sum(tot_emp) OVER (PARTITION BY target, year), 0) AS share
FROM (""" + WAGE_PANEL_DETAIL_SQL + """)
"""

CODE_SET_COVERAGE_SQL = """
WITH obs AS (""" + WAGE_OBSERVATIONS_SQL + """),
codes AS (""" + OCCUPATION_CODE_SET_SQL + """),
n AS (SELECT target, count(*) AS n_codes FROM codes GROUP BY target),
y AS (SELECT DISTINCT year FROM obs),
h AS (
  SELECT c.target, o.year, count(DISTINCT o.occ_code) AS codes_found, count(*) AS n_obs,
         CAST(sum(o.tot_emp) AS BIGINT) AS tot_emp
  FROM obs o JOIN codes c USING (occ_code) GROUP BY c.target, o.year
)
SELECT n.target, y.year, n.n_codes, coalesce(h.codes_found, 0) AS codes_found, coalesce(h.n_obs, 0) AS n_obs,
       coalesce(h.tot_emp, 0) AS tot_emp
FROM n CROSS JOIN y LEFT JOIN h ON h.target = n.target AND h.year = y.year
"""

UNMATCHED_INDUSTRIES_SQL = r"""
WITH books AS (SELECT DISTINCT path FROM sheet_cells WHERE sheet_idx = 1 AND sheet = 'Contents'),
ind AS (
  SELECT c.path, c.row, regexp_replace(c.text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS industry
  FROM sheet_cells c SEMI JOIN books USING (path)
  WHERE c.sheet_idx = 2 AND c.col = 2 AND c.row BETWEEN 11 AND 96 AND c.text IS NOT NULL
)
SELECT path, row, industry FROM ind ANTI JOIN (""" + INDUSTRY_CROSSWALK_SQL + """) x USING (industry)
"""

RELEASE_FACTOR_DRIFT_SQL = """
SELECT year, naics, count(DISTINCT path) AS n_releases, min(l_w) AS min_l_w, max(l_w) AS max_l_w,
       max(l_w) FILTER (WHERE path = 'va/current/components_of_value_added.xlsx') AS current_l_w
FROM (""" + LABOR_COST_FACTORS_SQL + """) WHERE l_w IS NOT NULL GROUP BY year, naics
"""

UNMAPPED_OCCUPATION_CODES_SQL = """
WITH p AS (""" + _PARSED_CURRENT_SQL + """),
obs AS (SELECT DISTINCT area, year, occ_code, occ_title, naics, emp, wage FROM p WHERE o_group = 'detailed'),
h AS (
  SELECT path, row,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 1) AS a,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 5) AS b,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 7) AS c
  FROM sheet_cells WHERE sheet = 'OES2019 Hybrid' AND row BETWEEN 7 AND 874 AND col BETWEEN 1 AND 9
  GROUP BY path, row
), lg AS (
  SELECT path, row,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 1) AS a,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 3) AS b,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 5) AS c
  FROM sheet_cells WHERE sheet = 'OES use of combined SOC data.' AND row BETWEEN 11 AND 838 AND col BETWEEN 1 AND 6
  GROUP BY path, row
), known AS (
  SELECT DISTINCT code FROM (SELECT unnest([a, b, c]) AS code FROM h UNION ALL SELECT unnest([a, b, c]) FROM lg)
  WHERE code IS NOT NULL
)
SELECT year, occ_code, count(*) AS n_obs, CAST(coalesce(sum(emp), 0) AS BIGINT) AS tot_emp
FROM obs WHERE occ_code NOT IN (SELECT code FROM known) GROUP BY year, occ_code
"""

ACCOUNTS_LABEL_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, label ASC NULLS LAST) AS INTEGER) AS rank, label, n
FROM (SELECT label, count(*) AS n FROM (""" + CHOSEN_RECORDS_SQL + """) WHERE source = 'accounts' GROUP BY label)
QUALIFY rank <= 8
"""

LATEST_RESPONSES_UPSERT_SQL = """
SELECT source, request, arg_max(response_id, (fetched_at, response_id)) AS response_id,
       max(fetched_at) AS fetched_at
FROM api_responses WHERE status = 200 GROUP BY source, request
"""

OCCUPATION_CODE_CLOSURE_SQL = """
WITH RECURSIVE h AS (
  SELECT path, row,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 1) AS a,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 5) AS b,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 7) AS c
  FROM sheet_cells WHERE sheet = 'OES2019 Hybrid' AND row BETWEEN 7 AND 874 AND col BETWEEN 1 AND 9
  GROUP BY path, row
), lg AS (
  SELECT path, row,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 1) AS a,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 3) AS b,
         max(""" + CELL_TEXT_SQL + """) FILTER (WHERE col = 5) AS c
  FROM sheet_cells WHERE sheet = 'OES use of combined SOC data.' AND row BETWEEN 11 AND 838 AND col BETWEEN 1 AND 6
  GROUP BY path, row
), rows_ AS (SELECT list_filter([a, b, c], lambda x: x IS NOT NULL) AS codes FROM h
             UNION ALL SELECT list_filter([a, b, c], lambda x: x IS NOT NULL) FROM lg),
edges AS (
  SELECT DISTINCT x AS src, y AS dst FROM (SELECT unnest(codes) AS x, codes FROM rows_), LATERAL (SELECT unnest(codes) AS y)
),
reach(target, code) AS (
  SELECT DISTINCT a, a FROM h WHERE a IS NOT NULL
  UNION
  SELECT r.target, e.dst FROM reach r JOIN edges e ON e.src = r.code
)
SELECT target, code AS occ_code FROM reach
"""

def _present(label: str) -> str:
    return f"count(*) FILTER (WHERE label = '{label}') > 0"


ACCOUNTS_FILL_REPORT_SQL = """
WITH f AS (
  SELECT year, industry AS naics, label, data_value FROM (""" + CHOSEN_RECORDS_SQL + """)
  WHERE source = 'accounts' AND label IN ('Compensation of employees', 'Energy inputs',
    'Gross operating surplus', 'Intermediate inputs', 'Materials inputs', 'Purchased-services inputs',
    'Taxes on production and imports less subsidies', 'Value added')
)
SELECT year, naics,
       list_filter([""" + ", ".join(
    f"CASE WHEN NOT ({_present(lab)}) THEN '{lab}' END" for lab in sorted([
        "Compensation of employees", "Energy inputs", "Gross operating surplus", "Intermediate inputs",
        "Materials inputs", "Purchased-services inputs", "Taxes on production and imports less subsidies",
        "Value added"])) + """], lambda x: x IS NOT NULL) AS absent,
       bool_or(data_value IS NULL) AS has_null, NOT bool_or(data_value IS NULL) AS kept
FROM f GROUP BY year, naics
"""

QUARANTINE_WAGE_ROWS_SQL = """
WITH c AS (""" + CURRENT_ROWS_SQL + """),
r AS (
  SELECT path, row, unnest([
    CASE WHEN tot_emp.number IS NOT NULL AND tot_emp.number <> floor(tot_emp.number) THEN 'fractional_tot_emp' END,
    CASE WHEN a_mean.number IS NOT NULL AND a_mean.number <> floor(a_mean.number) THEN 'fractional_a_mean' END,
    CASE WHEN naics IS NULL THEN 'null_naics' END,
    CASE WHEN NOT coalesce(regexp_full_match(occ_code, '[0-9]{2}-[0-9]{4}'), false) THEN 'bad_occ_code' END
  ]) AS reason FROM c
)
SELECT DISTINCT path, row, reason FROM r WHERE reason IS NOT NULL
"""

INGEST_WAGE_ROWS_STREAM_SQL = """
SELECT DISTINCT w.* FROM wage_rows w
JOIN (SELECT path, max(ingested_at) AS ingested_at FROM wage_rows GROUP BY path) l USING (path, ingested_at)
"""

ANNUAL_PERIOD_CHECK_SQL = """
WITH obs AS (
  SELECT s.* FROM (""" + SERIES_PAYLOAD_SCAN_SQL + """) s SEMI JOIN (""" + CHOSEN_RESPONSES_SQL + """) c
  USING (response_id)
  WHERE regexp_full_match(series_id, 'CMU20[23].{10}D')
), p AS (
  SELECT substr(series_id, 7, 10) AS grp, substr(series_id, 6, 1) AS comp, year, period,
         CAST(value AS DOUBLE) AS v, period IN ('Q01', 'Q02', 'Q03', 'Q04') AS q
  FROM obs
), g AS (
  SELECT grp, year,
         avg(v) FILTER (WHERE comp = '2') AS w, avg(v) FILTER (WHERE comp = '3') AS b,
         count(*) FILTER (WHERE comp = '2') AS nw, count(*) FILTER (WHERE comp = '3') AS nb,
         avg(v) FILTER (WHERE comp = '2' AND q) AS wq, avg(v) FILTER (WHERE comp = '3' AND q) AS bq,
         count(*) FILTER (WHERE comp = '2' AND q) AS nwq, count(*) FILTER (WHERE comp = '3' AND q) AS nbq,
         count(*) FILTER (WHERE NOT coalesce(q, false)) AS n_annual
  FROM p GROUP BY grp, year
)
SELECT grp AS "group", year, (w + b) / nullif(w, 0) AS pooled,
       CASE WHEN nwq > 0 AND nbq > 0 THEN (wq + bq) / nullif(wq, 0) END AS quarters_only, n_annual
FROM g WHERE nw > 0 AND nb > 0
"""

RESPONSE_SHAPE_CHECK_SQL = """
WITH r AS (
  SELECT response_id, source, json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.Results.series') END AS series,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.BEAAPI.Results') END AS res
  FROM api_responses WHERE status = 200
), s AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'invalid'
         WHEN source = 'series' THEN CASE WHEN json_type(series) = 'ARRAY' THEN 'series' ELSE 'none' END
         WHEN json_type(res) = 'OBJECT' AND json_type(json_extract(res, '$.Data')) = 'ARRAY' THEN 'object'
         WHEN json_type(res) = 'ARRAY' AND json_type(json_extract(res, '$[0].Data')) = 'ARRAY' THEN 'array'
         ELSE 'none' END AS shape
  FROM r
)
SELECT response_id, source, shape,
       CAST(CASE shape WHEN 'series' THEN json_array_length(series)
                       WHEN 'object' THEN json_array_length(json_extract(res, '$.Data'))
                       WHEN 'array' THEN json_array_length(json_extract(res, '$[0].Data'))
                       ELSE 0 END AS BIGINT) AS n_records
FROM s
"""

WORKBOOK_SUPPRESSION_REPORT_SQL = r"""
WITH l AS (""" + SHEET_INDEX_LOOKUP_SQL + r"""),
books AS (SELECT DISTINCT path FROM sheet_cells WHERE sheet_idx = 1 AND sheet = 'Contents'),
ind AS (
  SELECT c.path, c.row FROM sheet_cells c SEMI JOIN books USING (path)
  WHERE c.sheet_idx = 2 AND c.col = 2 AND c.row BETWEEN 11 AND 96 AND c.text IS NOT NULL
),
grid AS (
  SELECT i.path, i.row, l.measure, l.sheet_idx, y.col
  FROM ind i JOIN l USING (path) CROSS JOIN (SELECT range AS col FROM range(14, 26)) y
),
g AS (
  SELECT g.path, g.measure, g.row, v.path IS NULL AS missing, coalesce(v.text IS NOT NULL, false) AS withheld
  FROM grid g LEFT JOIN sheet_cells v
    ON v.path = g.path AND v.sheet_idx = g.sheet_idx AND v.row = g.row AND v.col = g.col
)
SELECT path, measure, count(*) FILTER (WHERE withheld) AS withheld, count(*) FILTER (WHERE missing) AS missing,
       count(DISTINCT row) FILTER (WHERE withheld OR missing) AS rows_hit
FROM g GROUP BY path, measure
"""

VALIDATE_WORKBOOK_LAYOUT_SQL = r"""
WITH books AS (SELECT DISTINCT path FROM sheet_cells WHERE sheet_idx = 1 AND sheet = 'Contents'),
lab AS (
  SELECT path, CAST(count(*) AS INTEGER) AS n_labels,
         list(regexp_replace(text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS texts
  FROM sheet_cells WHERE sheet_idx = 1 AND col = 3 AND row BETWEEN 5 AND 17 AND text IS NOT NULL GROUP BY path
),
ms AS (SELECT DISTINCT path, sheet_idx FROM sheet_cells WHERE sheet_idx BETWEEN 2 AND 14),
nms AS (SELECT path, CAST(count(*) AS INTEGER) AS n_measure_sheets FROM ms GROUP BY path),
names AS (
  SELECT path, sheet_idx, list((row, text) ORDER BY row, text) AS names
  FROM sheet_cells WHERE sheet_idx BETWEEN 2 AND 14 AND col = 2 AND row BETWEEN 11 AND 96 AND text IS NOT NULL
  GROUP BY path, sheet_idx
),
same AS (
  SELECT ms.path, count(DISTINCT coalesce(CAST(n.names AS VARCHAR), '[]')) = 1 AS same_industries,
         CAST(coalesce(max(len(n.names)) FILTER (WHERE ms.sheet_idx = 2), 0) AS INTEGER) AS n_industries
  FROM ms LEFT JOIN names n USING (path, sheet_idx) GROUP BY ms.path
),
wh AS (
  SELECT path, count(*) AS withheld FROM sheet_cells
  WHERE sheet_idx BETWEEN 2 AND 14 AND row BETWEEN 11 AND 96 AND col BETWEEN 14 AND 25 AND text IS NOT NULL
  GROUP BY path
)
SELECT b.path, coalesce(lab.n_labels, 0) AS n_labels,
       coalesce(list_has_all(lab.texts, ['Wages and salaries', 'Compensation of employees', 'Value Added',
         'Gross operating surplus', 'Taxes on production and imports, less subsidies']), false) AS has_needed,
       coalesce(nms.n_measure_sheets, 0) AS n_measure_sheets, coalesce(same.n_industries, 0) AS n_industries,
       coalesce(same.same_industries, true) AS same_industries, coalesce(wh.withheld, 0) AS withheld
FROM books b LEFT JOIN lab USING (path) LEFT JOIN nms USING (path) LEFT JOIN same USING (path)
LEFT JOIN wh USING (path)
"""
