"""Payload profiles and energy footprints against plain-Python versions."""

import collections
import datetime as dt
import json
import math

import pytest

from carbonlake.plans.footprint import energy_footprint
from carbonlake.queries import loads, payloads
from carbonlake.sources.landing import Landing
from conftest import data_dir

TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null",
         dict: "object", list: "array"}


def _members(value, at=""):
    for k, v in value.items():
        path = f"{at}/{k.replace('~', '~0').replace('/', '~1')}"
        yield path, TYPES[type(v)]
        if isinstance(v, dict):
            yield from _members(v, path)


def _refuse(constant):
    raise ValueError(constant)


def _profile(landing):
    seen = collections.defaultdict(list)
    for t in ("factor_raw", "estimate_raw"):
        for r in landing.table(t).collect():
            try:
                value = json.loads(r["raw_data"], parse_constant=_refuse)
            except ValueError:
                continue
            for field in _members(value) if isinstance(value, dict) else ():
                seen[(t, *field)].append(r["fetched_at"])
    return {k: (len(v), min(v), max(v)) for k, v in seen.items()}


def _same(spark, folder):
    got = payloads.payload_profile(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _profile(Landing(spark, folder))
    return len(got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_profile(spark, folder):
    assert _same(spark, data_dir(folder)) > 20


def test_payload_profile_of_unusual_payloads(spark):
    # Made-up payloads: repeated, empty and escaped names, deep nesting, broken texts.
    deep = '{"d": ' * 12 + "1" + "}" * 12
    texts = ['{"a": {"x": 1}, "a": {"y": 2}}', '{"A": 1, "a": "1"}', '{"": {"": null}}',
             '{"a/b": {"~c": [{"no": 1}]}, "a.b": true}', deep, "{}", "[1]", '{"a": 1} x', '{"a": NaN}',
             '{"n": 1e400, "m": 123456789012345678901234567890123456789012, "f": 1.0}', '"text"', ""]
    root = loads.workspace(spark, "payloads").root
    at = dt.datetime(2026, 1, 1)
    for t, rows in (("factor_raw", texts), ("estimate_raw", [])):
        spark.createDataFrame([(i, None, x, at + dt.timedelta(i)) for i, x in enumerate(rows)],
                              "id BIGINT, key STRING, raw_data STRING, fetched_at TIMESTAMP").write.parquet(
            f"{root}/input/{t}.parquet")
    assert _same(spark, f"{root}/input") > 20


def test_energy_footprint(spark):
    # Made-up readings: (reading, site, country, time, kWh).
    at = lambda month, day=1: dt.datetime(2024, month, day, 23, 59)
    rows = [(1, 1, "A", at(1), 10.0), (1, 1, "A", at(1), 10.0), (2, 1, "A", at(1), 10.0),
            (2, 1, "A", at(1, 31), 0.5), (3, 1, "A", at(2), 0.0), (4, 2, "B", at(1), 7.0),
            (5, 3, "C", at(1), 3.0), (6, 4, None, at(1), 2.0), (7, None, "A", at(1), 1.0),
            (8, 1, "A", None, 1.0), (9, 1, "A", at(1), None), (10, 1, "A", at(1), -1.0),
            (11, 1, "A", at(1), math.inf), (12, 1, "A", at(1), math.nan)]
    readings = spark.createDataFrame(
        rows, "reading INT, site BIGINT, country_name STRING, read_at TIMESTAMP_NTZ, kwh DOUBLE")
    factors = spark.createDataFrame(
        [("A", "Energy", 2024, 0.5, "own"), ("A", "Waste", 2024, 9.0, "own"),
         ("B", "Energy", 2023, 9.0, "own"), ("C", "Energy", 2024, None, "none")],
        "country_name STRING, sector_name STRING, year INT, factor DOUBLE, basis STRING")
    day = lambda month: dt.date(2024, month, 1)
    assert set(map(tuple, energy_footprint(readings, factors).collect())) == {
        (1, day(1), "A", 3, 20.5, 10.25, "own"), (1, day(2), "A", 1, 0.0, 0.0, "own"),
        (2, day(1), "B", 1, 7.0, None, "none"), (3, day(1), "C", 1, 3.0, None, "none"),
        (4, day(1), None, 1, 2.0, None, "none")}
