"""Bad values fail a job only where they count. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from laborcost import schemas
from laborcost.functions import parse_decimal_strict, parse_integer_strict, parse_suppressed_number
from laborcost.operators import factors, wages
from laborcost.operators.closure import connected_labels
from laborcost.sources import storage

PATH = "oesm19in4/A000123/natsector_M2019_dl.xlsx"


def survey_rows(spark, code, deliveries):
    """One row per (day, headcount) of the same survey file."""
    names = [f.name for f in schemas.WAGE_ROWS]
    rows = []
    for day, headcount in deliveries:
        given = {"path": PATH, "sheet": "s", "sheet_idx": 1, "row": 2, "ingested_at": dt.datetime(2020, 1, day), "area": "1", "naics": "11",
                 "occ_code": code, "occ_title": "t", "o_group": "detailed", "tot_emp": (headcount, None), "a_mean": (100.0, None)}
        rows.append(tuple(given.get(n) for n in names))
    return spark.createDataFrame(rows, schemas.WAGE_ROWS)


def test_only_a_current_fraction_fails(spark, small):
    cells = spark.read.parquet(f"{small}/sheet_cells.parquet")
    code = wages.code_set_from_cells(cells).first()["occ_code"]
    panel = wages.wage_panel(survey_rows(spark, code, [(1, 1.5), (2, 10.0)]), cells).collect()
    assert panel and {r["tot_emp"] for r in panel} == {10}
    with pytest.raises(Exception, match="fraction"):
        wages.wage_panel(survey_rows(spark, code, [(1, 10.0), (2, 1.5)]), cells).collect()


def test_strict_numbers(spark):
    def read(value, parse):
        return spark.createDataFrame([(value,)], "v string").select(parse(F.col("v"), "test")).first()[0]
    assert read("-1.5e2", parse_decimal_strict) == -150.0
    for bad in ("NaN", "Infinity", "5d", "1\n"):
        with pytest.raises(Exception, match="not a number"):
            read(bad, parse_decimal_strict)
    with pytest.raises(Exception, match="not integer text"):
        read("9" * 30, parse_integer_strict)
    cell = spark.createDataFrame([((None, "12\n"),), ((None, "12"),)], "c struct<number:double,text:string>")
    assert [r[0] for r in cell.select(parse_suppressed_number(F.col("c"), "test")).collect()] == [None, 12]


def test_a_repeated_label_fails_beside_a_null(spark):
    labels = schemas.ACCOUNTS_LABELS
    rows = [(2019, "54", labels[0], "1"), (2019, "54", labels[0], "2"), (2019, "54", labels[1], None)]
    measures = factors.account_measures(spark.createDataFrame(rows, "year int, industry string, label string, data_value string"))
    for result in (factors.input_cost_ratios, factors.negative_tax_rows):
        with pytest.raises(Exception, match="repeated"):
            result(measures).collect()


def test_payroll_beyond_long(spark):
    rows = spark.createDataFrame([("a", 10 ** 12, 10 ** 8), ("a", 10 ** 12, 3 * 10 ** 8)], "occ_code string, tot_emp long, a_mean long")
    assert wages.global_weighted_mean(rows).first()["mean_wage"] == 2e8


def test_long_chain_is_one_component(spark):
    names = [f"{i:04d}" for i in range(400)]
    pairs = list(zip(names, names[1:]))
    labels = connected_labels(spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src string, dst string")).collect()
    assert len(labels) == 400 and {r["label"] for r in labels} == {"0000"}


def test_csv_keeps_text(spark):
    rows = [(" a ", "", 1), (None, "x,\"y\"", 2), ("", None, 3)]
    schema = spark.createDataFrame([], "Key string, Desc string, ordinal long").schema
    out = storage.run_folder(spark, "csv-test")
    storage.write_csv(spark.createDataFrame(rows, schema), out)
    assert sorted(map(tuple, storage.read_csv(spark, out, schema).collect()), key=lambda r: r[2]) == rows
