"""Small built inputs for the rules that are easy to get wrong: null handling,
first-row choice, pivots with absent or repeated measures, rounding, code
extraction, file selection and response shapes. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborcost import schemas
from laborcost.functions import extract_code, parse_suppressed_number, round_half_even
from laborcost.operators import costs, factors, reports, wages
from laborcost.sources import responses, survey_files
from laborcost.sources.tables import read_table


def test_first_label_wins_whatever_the_partitioning(spark):
    rows = [("48A", "Sightseeing (A,Q)", 1), ("48TW", "Transportation (A,Q)", 2),
            ("31G", "Manufacturing (A,Q)", 3), ("GDP", "All (A,Q)", 4)]
    labels = spark.createDataFrame(rows, schemas.INDUSTRY_LABELS)
    for n in (1, 3, 7):
        got = {r["naics"]: r["industry"] for r in
               factors.industry_crosswalk(labels.repartition(n)).collect()}
        assert got == {"48": "Sightseeing", "31": "Manufacturing"}


def _panel(spark, rows):
    schema = "target string, year int, naics string, tot_emp long, payroll long, a_mean double"
    return spark.createDataFrame([(t, y, n, e, e * w, float(w)) for t, y, n, e, w in rows], schema)


def test_sector_method_example(spark):
    panel = _panel(spark, [("T", 2019, "a", 10, 12000), ("T", 2019, "b", 10, 12000), ("T", 2019, "c", 10, 12000)])
    lf = spark.createDataFrame([(2019, "a", 1.2), (2019, "b", 1.2)], "year int, naics string, l_w double")
    ir = spark.createDataFrame([(2019, "a", -0.1, 0.0, 0.25, 0.25)],
                               "year int, naics string, top_coe double, ii_coe double, gos_coe double, enepsi_coe double")
    got = costs.cost_sector_method(panel, lf, ir).collect()
    assert [(r.target, r.year, round(r.jbsc, 9)) for r in got] == [("T", 2019, 900.0)]


def test_aggregate_method_example_has_no_clamp(spark):
    annual = spark.createDataFrame([("T", 2019, 1, 12000.0)], "target string, year int, tot_emp long, mean_wage double")
    mult = spark.createDataFrame([(2019, 1.2)], "year int, salary_to_total_compensation double")
    use = spark.createDataFrame([(2019, 0.25, 0.25, -0.1)], "year int, ti_coe double, gos_coe double, top_coe double")
    got = costs.cost_aggregate_method(annual, mult, use).collect()
    assert round(got[0].car, 9) == 1680.0


def test_suppressed_cells(spark):
    cells = [(None, "120"), (None, "5"), (None, "-12"), (None, "12.5"), (None, "1,200"), (None, "**"),
             (5.0, None), (None, None), (None, " 450")]
    df = spark.createDataFrame([((n, t),) for n, t in cells], T.StructType([T.StructField("c", schemas.CELL)]))
    got = [r[0] for r in df.select(parse_suppressed_number(F.col("c"), "c")).collect()]
    assert got == [120, None, None, None, None, None, 5, None, None]
    bad = spark.createDataFrame([((5.5, None),)], T.StructType([T.StructField("c", schemas.CELL)]))
    with pytest.raises(Exception, match="fractional"):
        bad.select(parse_suppressed_number(F.col("c"), "c")).collect()


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-2.5,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"))).collect()] == [0, 2, 2, -2, None]


def test_code_extraction(spark):
    df = spark.createDataFrame([("113FF",), ("44RT",), ("4A0",), ("6",), ("GDP",), ("31-33",)], "k string")
    assert [r[0] for r in df.select(extract_code(F.col("k"))).collect()] == ["113", "44", None, None, None, "31-33"]


def _wage_row(path, row, naics, occ, emp, wage, at=dt.datetime(2013, 1, 1), sheet_idx=1):
    return (path, "s", sheet_idx, row, at, "A1", "Area", naics, "t", occ, "title", "detailed",
            emp, None, None, wage, None)


def test_file_selection_and_latest_delivery(spark):
    good = "oesm12in4/A1/natsector_M2012_dl.xlsx"
    rows = [
        _wage_row(good, 2, "54", "15-1111", (10.0, None), (100.0, None)),
        _wage_row(good, 3, "54", "15-1111", (30.0, None), (200.0, None)),
        _wage_row(good, 3, "99", "15-1111", (30.0, None), (200.0, None)),
        _wage_row(good, 4, None, "15-1111", (50.0, None), (None, "*")),
        _wage_row("oesm12in4/A1/~$natsector_M2012_dl.xlsx", 2, "54", "15-1111", (1.0, None), (1.0, None)),
        _wage_row("oesm12in4/A1/natsector_M2011_dl.xlsx", 2, "54", "15-1111", (1.0, None), (1.0, None)),
        _wage_row("oesm12in4/A1/nat4d_M2012_dl.xlsx", 2, "54", "15-1111", (1.5, None), (1.0, None)),
        _wage_row(good, 2, "54", "15-1111", (99.0, None), (99.0, None), at=dt.datetime(2012, 6, 1)),
    ]
    df = spark.createDataFrame(rows, schemas.WAGE_ROWS)
    files = {r.path: (r.selected, r.year, r.deliveries) for r in survey_files.file_set_scan(df).collect()}
    assert files[good] == (True, 2012, 2)
    assert all(not v[0] and v[1] is None for k, v in files.items() if k != good)
    obs = wages.wage_observations(df).collect()
    assert sorted((o.naics, o.tot_emp, o.a_mean) for o in obs if o.naics) == [("54", 10, 100), ("54", 30, 200)]
    assert [(o.tot_emp, o.a_mean) for o in obs if o.naics is None] == [(50, None)]
    codes = spark.createDataFrame([("T", "15-1111")], "target string, occ_code string")
    panel = wages.panel_with_payroll(wages.complete_target_observations(wages.wage_observations(df), codes),
                                     ["target", "year", "naics"]).collect()
    assert [(p.tot_emp, p.a_mean) for p in panel] == [(40, 175.0)]


def test_code_set_is_one_hop(spark):
    hybrid = spark.createDataFrame([("T", "a", "s1"), ("T", "b", "s2"), ("U", "c", "s3")],
                                   "oes19 string, oes18 string, soc10 string")
    legacy = spark.createDataFrame([("x", "s1", "y")], "oes10 string, soc10 string, soc00 string")
    got = wages.occupation_code_set(hybrid, legacy).collect()
    assert sorted(r.occ_code for r in got if r.target == "T") == ["T", "a", "b", "s1", "s2", "x", "y"]


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, src, req, dt.datetime(2020, 1, 1, 0, i), status, body) for i, (src, req, status, body) in enumerate(rows, 1)],
        schemas.API_RESPONSES)


def _series_body(points):
    series = {}
    for sid, year, period, value in points:
        series.setdefault(sid, []).append({"year": str(year), "period": period, "value": value})
    return json.dumps({"Results": {"series": [{"seriesID": k, "data": v} for k, v in series.items()]}})


def test_multiplier_is_a_ratio_of_means(spark):
    g = "0000000001"
    body = _series_body([(f"CMU202{g}D", 2019, "Q01", "10"), (f"CMU202{g}D", 2019, "Q02", "30"),
                         (f"CMU203{g}D", 2019, "Q01", "5"), (f"CMU203{g}D", 2019, "Q02", "5"),
                         (f"CMU202{g}D", 2018, "Q01", "10"), (f"CMU201{g}D", 2019, "Q01", "-")])
    resp = _responses(spark, [("series", "r1", 500, "{}"), ("series", "r1", 200, body)])
    got = factors.compensation_multiplier(factors.chosen_series_observations(resp)).collect()
    assert [(r.group, r.year, r.salary_to_total_compensation) for r in got] == [(g, 2019, 1.25)]


def _accounts_body(records, as_array):
    results = {"Data": records}
    return json.dumps({"BEAAPI": {"Results": [results] if as_array else results}})


def _rec(year, industry, label, value):
    return {"Year": str(year), "Industry": industry, "IndustrYDescription": label, "DataValue": value}


def test_accounts_shapes_zero_fill_and_nulls(spark):
    labels = schemas.ACCOUNTS_LABELS
    full = [_rec(2019, "A", lab, "10") for lab in labels if lab != "Energy inputs"]
    with_null = [_rec(2019, "B", lab, None if lab == "Energy inputs" else "10") for lab in labels]
    zero_comp = [_rec(2019, "C", lab, "0" if lab.startswith("Compensation") else "5") for lab in labels]
    records = full + with_null + zero_comp
    for as_array in (False, True):
        resp = _responses(spark, [("accounts", "q", 200, _accounts_body(records, as_array))])
        rec = factors.chosen_records(resp, "accounts")
        got = {r.naics: r for r in factors.input_cost_ratios(factors.account_measures(rec)).collect()}
        assert set(got) == {"A", "C"}
        assert got["A"].enepsi_coe == 1.0 and got["A"].top_coe == 1.0
        assert got["C"].top_coe is None and got["C"].enepsi_coe is None
    twice = records + [_rec(2019, "A", "Value added", "3")]
    resp = _responses(spark, [("accounts", "q", 200, _accounts_body(twice, False))])
    with pytest.raises(Exception, match="repeated"):
        factors.input_cost_ratios(factors.account_measures(factors.chosen_records(resp, "accounts"))).collect()


def test_records_without_data_and_failed_requests_fail(spark):
    resp = _responses(spark, [("accounts", "q", 200, json.dumps({"BEAAPI": {"Results": {"Error": "x"}}}))])
    with pytest.raises(Exception, match="without BEAAPI.Results Data"):
        responses.record_payload_scan(resp).collect()
    failed = _responses(spark, [("use_table", "q", 500, "{}"), ("use_table", "q", 429, "{}")])
    with pytest.raises(Exception, match="no successful response"):
        factors.chosen_records(failed, "use_table").collect()
    shapes = _responses(spark, [("accounts", "a", 200, _accounts_body([], True)),
                                ("accounts", "b", 200, _accounts_body([], False)),
                                ("accounts", "c", 200, "not json"),
                                ("series", "d", 200, json.dumps({"Results": {}}))])
    got = {r.response_id: r.shape for r in responses.response_shape_check(shapes).collect()}
    assert got == {1: "array", 2: "object", 3: "invalid", 4: "none"}


def test_text_after_json_is_invalid(spark):
    series = json.dumps({"Results": {"series": []}})
    tails = ["", " \n", " more", "}", "]", "{}", ", {}", '] [{}', '} {"b": {}']
    resp = _responses(spark, [("series", f"q{i}", 200, series + tail) for i, tail in enumerate(tails)])
    got = {r.response_id: r.shape for r in responses.response_shape_check(resp).collect()}
    assert [got[i + 1] for i in range(len(tails))] == ["series"] * 2 + ["invalid"] * 7
    assert responses.series_payload_scan(resp.where("response_id <= 2")).count() == 0
    for wrong in (3, 5, 6, 7):
        with pytest.raises(Exception, match="without Results.series"):
            responses.series_payload_scan(resp.where(f"response_id = {wrong}")).collect()


def test_use_table_rejects_non_integer_values(spark):
    body = json.dumps({"BEAAPI": {"Results": {"Data": [
        {"Year": "2019", "RowDescr": "Total Intermediate", "ColCode": "5415", "DataValue": "(D)"}]}}})
    resp = _responses(spark, [("use_table", "q", 200, body)])
    with pytest.raises(Exception, match="not integer text"):
        factors.use_table_ratios(factors.chosen_records(resp, "use_table")).collect()


def test_file_names_are_matched_once_a_path_and_not_on_every_row(spark, small):
    rows = survey_files.current_survey_rows(read_table(spark, small, "wage_rows"))
    assert rows.count() > 0
    assert "natsector" not in rows._jdf.queryExecution().executedPlan().toString()


def test_tasks_that_read_the_survey_do_not_gather_observations(spark, small):
    plan = reports.repeated_observation_counts(read_table(spark, small, "wage_rows"))._jdf.queryExecution().executedPlan().toString()
    assert "keys=[area" in plan and "keys=[area" not in plan[plan.rindex("REPARTITION_BY_COL"):]
