"""Typing and refusal rules of landed payloads, on rows built here.

All payloads below are made up for the test."""

from decimal import Decimal

from pyspark.sql import functions as F

from carbonlake.functions import json as jf
from carbonlake.plans import silver
from comparing import plan_text


def _factor_rows(spark, payloads):
    rows = [(i + 1, None, p, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "id BIGINT, sector STRING, raw_data STRING, fetched_at TIMESTAMP")


def test_factor_reasons_and_values(spark):
    payloads = [
        '{"id": "a", "year": 2024, "factor": 0.5}',            # 1 ok
        '{"id": "b", "year": "2024", "factor": "1.25"}',       # 2 ok, text numbers
        '{"id": "c", "year": 2024.0}',                          # 3 fraction year
        '{"id": "d", "year": 2024.5}',                          # 4
        '{"id": "e", "year": "n/a"}',                           # 5
        '{"id": "f", "factor": "NaN"}',                         # 6
        '{"id": "g", "factor": "1e400"}',                       # 7
        '{"id": "h", "factor": "abc"}',                         # 8
        '{"id": "i", "factor": "0.1234567890123456785"}',      # 9 rounds half up
        '{"id": "j", "factor": -0.0000000000000000005}',       # 10 rounds away from zero
        '{"year": 2020}',                                       # 11 no id
        '{"id": null}',                                         # 12 null id
        '{"id": "k", ',                                         # 13 truncated
        '[1, 2]',                                               # 14 not an object
        '{}',                                                   # 15 empty object
        '{"id": "l", "factor": true}',                          # 16 boolean factor
        '{"id": "m", "year": null, "factor": null, "region": " DE"}',  # 17 ok, nulls
        '{"id": "n", "name": 12.5, "region": {"a": 1}}',        # 18 non-string text fields
    ]
    got = {r["landing_id"]: r for r in silver.parse_factors(_factor_rows(spark, payloads)).collect()}
    reasons = {k: v["reason"] for k, v in got.items()}
    assert reasons == {1: None, 2: None, 3: "bad_year", 4: "bad_year", 5: "bad_year",
                       6: "bad_factor", 7: "bad_factor", 8: "bad_factor", 9: None, 10: None,
                       11: "missing_id", 12: "missing_id", 13: "invalid_json", 14: "invalid_json",
                       15: "missing_id", 16: "bad_factor", 17: None, 18: None}
    assert got[1]["year"] == 2024 and got[1]["factor"] == Decimal("0.5")
    assert got[2]["year"] == 2024 and got[2]["factor"] == Decimal("1.25")
    assert got[9]["factor"] == Decimal("0.123456789012345679")
    assert got[10]["factor"] == Decimal("-0.000000000000000001")
    assert got[17]["region"] == " DE" and got[17]["year"] is None
    assert got[18]["name"] == "12.5" and got[18]["region"] == '{"a":1}'


def test_first_accepted_landing_wins(spark):
    payloads = [
        '{"id": "a", "year": "bad", "name": "refused first"}',
        '{"id": "a", "year": 2020, "name": "second"}',
        '{"id": "a", "year": 2021, "name": "third"}',
        '{"id": "b", "name": "only"}',
    ]
    rows = silver.silver_factors(_factor_rows(spark, payloads)).orderBy("id").collect()
    assert [(r["id"], r["name"], r["year"]) for r in rows] == [("a", "second", 2020), ("b", "only", None)]


def test_estimate_reasons(spark):
    payloads = [
        '{"co2e": 10, "emission_factor": {"id": "x", "year": 2021}, "activity_data": {"activity_value": 1000}}',
        '{"error": "not_found"}',
        '{"co2e": "n/a", "emission_factor": {"id": "y"}}',
        '{"co2e": 1, "emission_factor": {"id": "z"}, "activity_data": {"activity_value": "-"}}',
        '{"co2e": 1, "emission_factor": {"id": "w", "year": "2024.5"}}',
    ]
    rows = [(i + 1, None, p, None) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "id BIGINT, activity_id STRING, raw_data STRING, fetched_at TIMESTAMP")
    got = {r["landing_id"]: r["reason"] for r in silver.parse_estimates(df).collect()}
    assert got == {1: None, 2: "missing_id", 3: "bad_co2e", 4: "bad_activity_value", 5: "bad_year"}


def test_regions_keep_case_and_spaces(spark):
    payloads = ['{"region": "US"}', '{"region": "us"}', '{"region": " DE"}', '{"region": "CA-BC"}',
                '{"region": "ROW_EU"}', '{"region": ""}', '{"region": null}', 'not json']
    codes = spark.createDataFrame([("US", "United States"), ("CA", "Canada"), ("DE", "Germany")],
                                  "code STRING, name STRING")
    got = dict(silver.silver_regions(_factor_rows(spark, payloads), codes)
               .select("region_code", "country_name").collect())
    assert got == {"US": "United States", "us": "United States", " DE": "Unknown",
                   "CA-BC": "Canada", "ROW_EU": "Unknown", "": "Unknown"}
    assert silver.landed_regions(_factor_rows(spark, payloads)).filter(F.col("region_code").isNull()).count() == 0


def test_long_payloads_are_read_like_short_ones(spark):
    raw = _factor_rows(spark, ['{"id":"a","description":"']).withColumn(
        "raw_data", F.concat("raw_data", F.repeat(F.lit("long "), 4 << 20), F.lit('","year":2021}')))
    row = silver.parse_factors(raw).first()
    assert (row["id"], row["year"], row["reason"]) == ("a", 2021, None)
    cut = raw.withColumn("raw_data", F.expr("substring(raw_data, 1, 20000000)"))
    assert silver.parse_factors(cut).first()["reason"] == "invalid_json"


def test_nothing_may_follow_a_payload(spark):
    ok = ['{"id":"x"}', ' {"id":"x"} \n', '{"id":"y","id":"x"}']
    bad = ['{"id":"x"}{"id":"y"}', '{"id":"x"} and more', '{"id":"x"} ] x', '{"id":"x"}} x', '] x',
           '{"id":"x"},"mark":1} x', '{"id":"x"},', "{'id':'x'}", '{"id":"x","factor":NaN}', "", None]
    got = silver.parse_factors(_factor_rows(spark, ok + bad)).orderBy("landing_id").collect()
    assert [r["reason"] for r in got] == [None] * len(ok) + ["invalid_json"] * len(bad)
    assert {r["id"] for r in got[:len(ok)]} == {"x"}
    whole = _factor_rows(spark, ok + bad).select(jf.parse("raw_data").isNull().alias("n"))
    assert [r["n"] for r in whole.collect()] == [False] * len(ok) + [True] * len(bad)
    assert [r["is_object"] for r in silver.parse_fields(_factor_rows(spark, ok + bad), {"n": "$.a.b"})
            .orderBy("landing_id").collect()] == [True] * len(ok) + [False] * len(bad)


def test_a_payload_is_parsed_once(spark):
    rows = spark.createDataFrame([(1, '{"source": "made up"}')], "id BIGINT, raw_data STRING")
    read = jf.parse_once(rows, ["id"], lambda v: {"text": jf.value_text(v)})
    assert plan_text(read).count("from_json") == 1
