"""Declared schemas of the raw tables and the measure labels each source uses."""

from pyspark.sql import types as T

CELL = T.StructType([
    T.StructField("number", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

WAGE_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("area", T.StringType()),
    T.StructField("area_title", T.StringType()),
    T.StructField("naics", T.StringType()),
    T.StructField("naics_title", T.StringType()),
    T.StructField("occ_code", T.StringType()),
    T.StructField("occ_title", T.StringType()),
    T.StructField("o_group", T.StringType()),
    T.StructField("tot_emp", CELL),
    T.StructField("emp_prse", CELL),
    T.StructField("h_mean", CELL),
    T.StructField("a_mean", CELL),
    T.StructField("a_median", CELL),
])

SHEET_CELLS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("number", T.DoubleType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

INDUSTRY_LABELS = T.StructType([
    T.StructField("Key", T.StringType()),
    T.StructField("Desc", T.StringType()),
    T.StructField("ordinal", T.LongType()),
])

# Body of a saved time-series response: Results.series[] of {seriesID, data[]}.
SERIES_BODY = (
    "Results STRUCT<series: ARRAY<STRUCT<seriesID: STRING, "
    "data: ARRAY<STRUCT<year: STRING, period: STRING, value: STRING>>>>>"
)

# Body of a saved use-table or industry-accounts response. Results is an
# object in one feed and an array (first element used) in the other, so it is
# declared as text, which keeps the raw JSON of either shape, and parsed once
# more with the schema of the shape it has.
RECORD_BODY = "BEAAPI STRUCT<Results: STRING>"

# Data records of a use-table or industry-accounts response.
RECORD = (
    "ARRAY<STRUCT<Year: STRING, RowDescr: STRING, ColCode: STRING, Industry: STRING, "
    "IndustrYDescription: STRING, DataValue: STRING>>"
)

# Use-table row labels, in the order intermediate, compensation, surplus, taxes.
USE_TABLE_LABELS = [
    "Total Intermediate",
    "Compensation of employees",
    "Gross operating surplus",
    "Other taxes on production",
]

# Industry-accounts measure labels read by the input-ratio job.
ACCOUNTS_LABELS = [
    "Compensation of employees",
    "Energy inputs",
    "Gross operating surplus",
    "Intermediate inputs",
    "Materials inputs",
    "Purchased-services inputs",
    "Taxes on production and imports less subsidies",
    "Value added",
]

# Value-added workbook measures the labor factor needs.
VALUE_ADDED_LABELS = [
    "Wages and salaries",
    "Compensation of employees",
    "Value Added",
    "Gross operating surplus",
    "Taxes on production and imports, less subsidies",
]

# Industry codes of the accounts that the wage survey publishes as ranges.
SECTOR_RANGES = {"31": "31-33", "44": "44-45", "48": "48-49"}

# Sheet names and cell ranges of the two occupation crosswalk workbooks.
HYBRID_SHEET = "OES2019 Hybrid"
HYBRID_HEADER_ROW = 6
HYBRID_ROWS = (7, 874)
HYBRID_COLS = (1, 9)
LEGACY_SHEET = "OES use of combined SOC data."
LEGACY_ROWS = (11, 838)
LEGACY_COLS = (1, 6)

# Layout of a value-added workbook: contents sheet, label cells, value block.
CONTENTS_SHEET = "Contents"
CONTENTS_LABEL_COL = 3
CONTENTS_FIRST_LABEL_ROW = 5
CONTENTS_LABEL_COUNT = 13
INDUSTRY_COL = 2
INDUSTRY_ROWS = (11, 96)
FIRST_YEAR = 2008
LAST_YEAR = 2019
FIRST_YEAR_COL = 14

CURRENT_WORKBOOK = "va/current/components_of_value_added.xlsx"
HEADLINE_GROUP = "0004410000"
USE_TABLE_INDUSTRY = "5415"
PUBLIC_ADMINISTRATION = "99"
