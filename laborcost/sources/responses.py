"""Saved API responses: status checks, the chosen response per request, and
flattening of the JSON bodies into rows.

Bodies are parsed with declared schemas. Response bodies can be large, so the
choice of the latest successful response is made on ids alone and the bodies
are joined back only for the chosen ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost import schemas
from laborcost.functions import checked, fail


def payload_status_check(responses: DataFrame) -> DataFrame:
    """Per source and request: fetch counts, the latest status, and whether any
    fetch succeeded."""
    latest = F.struct("fetched_at", "response_id")
    return (responses.groupBy("source", "request")
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.count(F.when(F.col("status") != 200, 1)).alias("n_failed"),
                 F.max_by("status", latest).alias("latest_status"),
                 F.max(F.col("status") == 200).alias("ok")))


def chosen_response_ids(responses: DataFrame, sources: list[str] | None = None,
                        require_success: bool = True) -> DataFrame:
    """``(response_id, source, request)`` of the latest status-200 response of
    each request (ties: larger id). With ``require_success`` the job fails when
    a request of these sources has no successful response."""
    rows = responses if sources is None else responses.where(F.col("source").isin(sources))
    ok = F.col("status") == 200
    per_request = (rows.groupBy("source", "request")
                   .agg(F.max(ok).alias("ok"),
                        F.max_by(F.when(ok, F.col("response_id")),
                                 F.when(ok, F.struct("fetched_at", "response_id"))).alias("response_id")))
    rid = F.col("response_id")
    if require_success:
        rid = checked(rid, F.col("ok"), F.concat(F.lit("no successful response for request "),
                                                 F.col("source"), F.lit(": "), F.col("request")))
    return (per_request.select(rid.alias("response_id"), "source", "request")
            .where(F.col("response_id").isNotNull()))


def first_and_latest_response_ids(responses: DataFrame) -> DataFrame:
    """``(response_id, version)``: the ``first`` and the ``latest`` status-200 response of each request
    (ties: the smaller id is the earlier). A request's only success comes once as each."""
    order = F.struct("fetched_at", "response_id")
    ends = (responses.where(F.col("status") == 200).groupBy("source", "request")
            .agg(F.min_by("response_id", order).alias("first"), F.max_by("response_id", order).alias("latest")))
    return ends.select(F.explode(F.array(*(F.struct(F.col(v).alias("response_id"), F.lit(v).alias("version")) for v in ("first", "latest")))).alias("v")).select("v.*")


def assert_requests_succeeded(responses: DataFrame, sources: list[str] | None = None) -> None:
    """Fails before a load when a request of ``sources`` has no status-200
    response. Runs one aggregation over the response metadata (bodies are not
    read); the plan check alone could be skipped when nothing else is computed."""
    rows = responses if sources is None else responses.where(F.col("source").isin(sources))
    bad = (rows.groupBy("source", "request").agg(F.max(F.col("status") == 200).alias("ok"))
           .where(~F.col("ok")).select("source", "request").limit(5).collect())
    if bad:
        listed = "; ".join(f"{r['source']}: {r['request']}" for r in bad)
        raise ValueError(f"no successful response for request {listed}")


def chosen_responses(responses: DataFrame, sources: list[str] | None = None,
                     require_success: bool = True) -> DataFrame:
    """The chosen responses with their bodies."""
    if require_success:
        assert_requests_succeeded(responses, sources)
    ids = chosen_response_ids(responses, sources, require_success).select("response_id")
    return responses.join(ids, "response_id", "left_semi")


def _parsed_whole(body, schema: str):
    """The JSON object (fields as in ``schema``) that makes up all of ``body``; null if other text follows it.
    A parser stops after the first value, so the text is read as an array's only element."""
    found = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"ARRAY<STRUCT<{schema}>>")
    return F.when((F.size(found) == 1) & F.endswith(F.rtrim(body, F.lit(" \n\r\t")), F.lit("}")), found[0])


def _whole_json(body):
    """``body`` as a variant if all of it is one JSON value, else null: text after the
    value cannot be valid both inside an array and inside an object."""
    inside = [F.try_parse_json(F.concat(F.lit(a), body, F.lit(b))) for a, b in (("[", "]"), ('{"a":', "}"))]
    return F.when(inside[0].isNotNull() & inside[1].isNotNull(), F.try_parse_json(body))


def _explode_checked(df: DataFrame, array: str, alias: str, *keep: str) -> DataFrame:
    """One row per element of a checked array column. ``explode_outer`` is used
    because a plain ``explode`` lets the optimizer infer a size filter on the
    array, evaluate the check for rows other filters exclude, and fail on them;
    the null rows that ``explode_outer`` adds for empty arrays are removed."""
    return (df.select(*keep, F.explode_outer(array).alias(alias))
            .where(F.col(alias).isNotNull()))


def series_payload_scan(responses: DataFrame) -> DataFrame:
    """One row per element of ``Results.series[].data[]`` of status-200 series
    responses: response_id, series_id, year (parsed), period and value as text.
    A body without ``Results.series`` fails the job."""
    parsed = (responses.where((F.col("source") == "series") & (F.col("status") == 200))
              .select("response_id", _parsed_whole(F.col("body"), schemas.SERIES_BODY).alias("j"))
              .select("response_id",
                      checked(F.col("j.Results.series"), F.col("j.Results.series").isNotNull(),
                              F.concat(F.lit("response without Results.series: "),
                                       F.col("response_id").cast("string"))).alias("series")))
    obs = (_explode_checked(parsed, "series", "s", "response_id")
           .select("response_id", F.col("s.seriesID").alias("series_id"), F.col("s.data").alias("data")))
    obs = _explode_checked(obs, "data", "d", "response_id", "series_id")
    year_text = F.col("d.year")
    return obs.select(
        "response_id", "series_id",
        F.when(year_text.rlike(r"^[0-9]+$"), year_text.cast("int"))
        .otherwise(fail(F.concat(F.lit("bad series year: "), F.coalesce(year_text, F.lit("null")))))
        .alias("year"),
        F.col("d.period").alias("period"), F.col("d.value").alias("value"))


def _records_of(results):
    """Data records of ``BEAAPI.Results`` given as raw JSON text: the object's
    Data, or the Data of the array's first element."""
    as_object = F.from_json(results, f"Data {schemas.RECORD}").getField("Data")
    as_array = F.from_json(results, f"ARRAY<STRUCT<Data: {schemas.RECORD}>>")[0].getField("Data")
    return F.when(F.startswith(F.ltrim(results), F.lit("[")), as_array).otherwise(as_object)


def record_payload_scan(responses: DataFrame) -> DataFrame:
    """One row per data record of status-200 use-table and accounts responses,
    whether ``BEAAPI.Results`` is an object or an array (first element used).
    A response with Data in neither place fails the job. Repeated records are kept."""
    parsed = (responses.where(F.col("source").isin("use_table", "accounts") & (F.col("status") == 200))
              .select("response_id", "source",
                      _parsed_whole(F.col("body"), schemas.RECORD_BODY).alias("j"))
              .select("response_id", "source", _records_of(F.col("j.BEAAPI.Results")).alias("data"))
              .select("response_id", "source",
                      checked(F.col("data"), F.col("data").isNotNull(),
                              F.concat(F.lit("response without BEAAPI.Results Data: "),
                                       F.col("response_id").cast("string"))).alias("data")))
    rec = _explode_checked(parsed, "data", "r", "response_id", "source")
    use = F.col("source") == "use_table"
    year_text = F.col("r.Year")
    return rec.select(
        "response_id", "source",
        F.when(year_text.rlike(r"^[0-9]+$"), year_text.cast("int"))
        .otherwise(fail(F.concat(F.lit("bad record year: "), F.coalesce(year_text, F.lit("null")))))
        .alias("year"),
        F.when(use, F.col("r.RowDescr")).otherwise(F.col("r.IndustrYDescription")).alias("label"),
        F.when(use, F.col("r.ColCode")).otherwise(F.col("r.Industry")).alias("industry"),
        F.col("r.DataValue").alias("data_value"))


def response_shape_check(responses: DataFrame) -> DataFrame:
    """Shape of each status-200 body: 'series', 'object', 'array', 'none' or
    'invalid' (not JSON), with the number of series or data records."""
    ok = responses.where(F.col("status") == 200)
    v = _whole_json(F.col("body"))
    series = F.try_variant_get(v, "$.Results.series", "array<variant>")
    results = F.try_variant_get(v, "$.BEAAPI.Results", "variant")
    obj_data = F.try_variant_get(results, "$.Data", "array<variant>")
    arr_data = F.try_variant_get(results, "$[0].Data", "array<variant>")
    shaped = ok.select("response_id", "source", v.alias("v"),
                       series.alias("series"), obj_data.alias("obj_data"),
                       arr_data.alias("arr_data"))
    is_series = F.col("source") == "series"
    shape = (F.when(F.col("v").isNull(), "invalid")
             .when(is_series & F.col("series").isNotNull(), "series")
             .when(is_series, "none")
             .when(F.col("obj_data").isNotNull(), "object")
             .when(F.col("arr_data").isNotNull(), "array")
             .otherwise("none"))
    n = (F.when(shape == "series", F.size("series"))
         .when(shape == "object", F.size("obj_data"))
         .when(shape == "array", F.size("arr_data"))
         .otherwise(0)).cast("long")
    return shaped.select("response_id", "source", shape.alias("shape"), n.alias("n_records"))


PAYLOAD_STATUS_CHECK_SQL = """
SELECT source, request, count(*) AS n_responses,
       count(*) FILTER (WHERE status <> 200) AS n_failed,
       arg_max(status, (fetched_at, response_id)) AS latest_status,
       bool_or(status = 200) AS ok
FROM api_responses GROUP BY source, request
"""


CHOSEN_RESPONSES_SQL = """
SELECT arg_max(response_id, (fetched_at, response_id)) AS response_id
FROM api_responses WHERE status = 200 GROUP BY source, request
"""

_SERIES_JSON = ('[{"seriesID": "VARCHAR", "data": '
                '[{"year": "VARCHAR", "period": "VARCHAR", "value": "VARCHAR"}]}]')

SERIES_PAYLOAD_SCAN_SQL = """
WITH s AS (
  SELECT response_id, unnest(from_json(json_extract(body, '$.Results.series'), '""" + _SERIES_JSON + """')) AS s
  FROM api_responses WHERE source = 'series' AND status = 200
), d AS (
  SELECT response_id, s.seriesID AS series_id, unnest(s.data) AS d FROM s
)
SELECT response_id, series_id, CAST(d.year AS INTEGER) AS year, d.period AS period, d.value AS value FROM d
"""

_RECORD_JSON = ('[{"Year": "VARCHAR", "RowDescr": "VARCHAR", "ColCode": "VARCHAR", "Industry": "VARCHAR", '
                '"IndustrYDescription": "VARCHAR", "DataValue": "VARCHAR"}]')

RECORD_PAYLOAD_SCAN_SQL = """
WITH r AS (
  SELECT response_id, source, json_extract(body, '$.BEAAPI.Results') AS res
  FROM api_responses WHERE source IN ('use_table', 'accounts') AND status = 200
), d AS (
  SELECT response_id, source,
         CASE WHEN json_type(res) = 'ARRAY' THEN json_extract(res, '$[0].Data')
              ELSE json_extract(res, '$.Data') END AS data
  FROM r
), e AS (
  SELECT response_id, source, unnest(from_json(data, '""" + _RECORD_JSON + """')) AS x FROM d
)
SELECT response_id, source, CAST(x.Year AS INTEGER) AS year,
       CASE WHEN source = 'use_table' THEN x.RowDescr ELSE x.IndustrYDescription END AS label,
       CASE WHEN source = 'use_table' THEN x.ColCode ELSE x.Industry END AS industry,
       x.DataValue AS data_value
FROM e
"""
