"""The aggregate method on the published inputs for software developers
(occupation 15-1256) of 2008 to 2019, and the two methods agreeing when every sector carries
the same non-negative factors."""

from __future__ import annotations

import math

from laborcost.functions import round_half_even
from laborcost.operators import costs, wages

# Published 2019 wage panel rows for occupation 15-1256: sector, headcount, mean annual wage.
PANEL_2019 = [
    ("11", 30, 98020), ("21", 720, 109490), ("22", 2360, 103950), ("23", 2330, 99580),
    ("31-33", 153470, 119330), ("42", 49540, 108900), ("44-45", 11750, 116760),
    ("48-49", 7470, 97980), ("51", 248350, 117300), ("52", 129710, 113250),
    ("53", 3200, 112130), ("54", 605030, 109930), ("55", 69940, 108880),
    ("56", 57690, 109040), ("61", 21190, 90090), ("62", 16720, 97690),
    ("71", 1100, 105140), ("72", 280, 75010), ("81", 5270, 101490),
]
# Published 2019 compensation multiplier and computer-services use-table ratios
# (intermediate inputs, operating surplus, other production taxes over compensation).
MULTIPLIER_2019 = 1.4300918593601522
USE_RATIOS_2019 = (0.3711816720257235, 0.19792422985167513, 0.006738797842547453)


# Published inputs and result of each year: headcount, payroll, compensation multiplier, the
# three use-table ratios in the order above, and the monthly cost.
YEARS = {
    2008: (860400, 78389841900, 1.3920630018529958, 0.6723882093442952, 0.18707974065904687, 0.00931755898669875, 19751),
    2009: (865780, 80791099100, 1.3971577017114913, 0.6154884392867559, 0.2564653856849273, 0.009983789906334145, 20447),
    2010: (860140, 80896805500, 1.3993593166043778, 0.6534447164396607, 0.2706941843445803, 0.009747087059064153, 21210),
    2011: (909100, 87220987400, 1.403623515260863, 0.6180173274800826, 0.27838942698534364, 0.0085476041158572, 21378),
    2012: (958700, 93364687300, 1.4121248320143347, 0.5293207312006647, 0.28566680515164106, 0.007566472787702535, 20887),
    2013: (996980, 99395320200, 1.4156933213536986, 0.5263269886464387, 0.26564597761712, 0.007579173485051904, 21166),
    2014: (1049040, 107249947400, 1.4295872736602888, 0.5235889012125552, 0.21794637801208344, 0.008035342402927729, 21309),
    2015: (1117810, 117208640900, 1.4269711331322708, 0.41300345224395857, 0.18843711375356945, 0.007552316413075907, 20062),
    2016: (1183260, 126449365400, 1.4269276643513646, 0.41666463677035376, 0.21155985352268206, 0.007603991588109679, 20787),
    2017: (1222600, 132918294600, 1.4306123817828156, 0.4057257242134683, 0.2015107451750576, 0.00744419685009631, 20928),
    2018: (1277030, 140856909200, 1.4275092936802973, 0.4130381553357306, 0.2023862825481664, 0.007030823690727708, 21289),
    2019: (1386150, 155181792700, 1.4300918593601522, 0.3711816720257235, 0.19792422985167513, 0.006738797842547453, 21025),
}


def _panel(spark, rows, target="15-1256", year=2019):
    schema = "target string, year int, naics string, tot_emp long, payroll long, a_mean double"
    return spark.createDataFrame([(target, year, n, e, e * w, float(w)) for n, e, w in rows], schema)


def test_published_2019_aggregate_cost(spark):
    annual = wages.annual_mean_wage(_panel(spark, PANEL_2019))
    row = annual.collect()[0]
    assert row.tot_emp == 1_386_150
    assert math.isclose(row.mean_wage, 155_181_792_700 / 1_386_150, rel_tol=1e-15)
    mult = spark.createDataFrame([(2019, MULTIPLIER_2019)], "year int, salary_to_total_compensation double")
    use = spark.createDataFrame([(2019, *USE_RATIOS_2019)], "year int, ti_coe double, gos_coe double, top_coe double")
    car = costs.cost_aggregate_method(annual, mult, use)
    got = car.select("car", round_half_even(car.car).alias("rounded")).collect()[0]
    assert math.isclose(got.car, 21024.5466, abs_tol=1e-3)
    assert got.rounded == 21025


def test_published_aggregate_costs_of_all_years(spark):
    panel = spark.createDataFrame([("15-1256", y, "54", e, p, p / e) for y, (e, p, *_) in YEARS.items()],
                                  "target string, year int, naics string, tot_emp long, payroll long, a_mean double")
    mult = spark.createDataFrame([(y, v[2]) for y, v in YEARS.items()], "year int, salary_to_total_compensation double")
    use = spark.createDataFrame([(y, *v[3:6]) for y, v in YEARS.items()], "year int, ti_coe double, gos_coe double, top_coe double")
    car = costs.cost_aggregate_method(wages.annual_mean_wage(panel), mult, use)
    assert {r.year: r.cost for r in car.select("year", round_half_even(car.car).alias("cost")).collect()} == {y: v[-1] for y, v in YEARS.items()}


def test_methods_agree_with_uniform_factors(spark):
    panel = _panel(spark, PANEL_2019)
    ti, gos, top = USE_RATIOS_2019
    annual = wages.annual_mean_wage(panel)
    mult = spark.createDataFrame([(2019, MULTIPLIER_2019)], "year int, salary_to_total_compensation double")
    use = spark.createDataFrame([(2019, ti, gos, top)], "year int, ti_coe double, gos_coe double, top_coe double")
    lf = spark.createDataFrame([(2019, n, MULTIPLIER_2019) for n, _, _ in PANEL_2019],
                               "year int, naics string, l_w double")
    ir = spark.createDataFrame([(2019, n, top, 0.0, gos, ti) for n, _, _ in PANEL_2019],
                               "year int, naics string, top_coe double, ii_coe double, gos_coe double, enepsi_coe double")
    a = costs.cost_aggregate_method(annual, mult, use).collect()[0].car
    b = costs.cost_sector_method(panel, lf, ir).collect()[0].jbsc
    assert math.isclose(a, b, rel_tol=1e-12)
