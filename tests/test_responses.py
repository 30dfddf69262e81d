"""Saved search pages and batch responses, on rows built here.

Page bodies, records and responses below are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from carbonlake.sources import estimates as est
from carbonlake.sources import pages as pg

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
PAGE_SCHEMA = "run_id BIGINT, sector STRING, page INT, fetched_at TIMESTAMP, status INT, body STRING"


def _body(ids, total=None, drop_total=False):
    b = {"results": [{"id": i, "sector": "S"} for i in ids]}
    if not drop_total:
        b["total_results"] = total
    return json.dumps(b)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_scan_reads_until_total(spark):
    ids = [f"r{i}" for i in range(120)]
    rows = [(1, "S", p + 1, T0 + dt.timedelta(seconds=p), 200, _body(ids[p * 50:(p + 1) * 50], 120))
            for p in range(3)]
    rows.append((1, "S", 4, T0, 200, _body([], 120)))
    got = pg.paginated_scan(_pages(spark, rows))
    assert got.count() == 120
    assert got.agg(F.max("page")).first()[0] == 3
    capped = pg.paginated_scan(_pages(spark, rows), cap=60)
    assert capped.count() == 100
    summary = pg.ingest_run_summary(_pages(spark, rows), cap=60).first()
    assert (summary["pages_read"], summary["stop_reason"]) == (2, "cap")


def test_scan_stop_rules(spark):
    rows = [
        (1, "A", 1, T0, 200, _body(["a1", "a2"], drop_total=True)),   # no total: stop after 1
        (1, "A", 2, T0, 200, _body(["a3"], 3)),
        (1, "B", 1, T0, 504, None),                                     # failed call, then retry
        (1, "B", 1, T0 + dt.timedelta(seconds=1), 200, _body(["b1"], 5)),
        (1, "B", 1, T0 + dt.timedelta(seconds=2), 200, _body(["b1"], 5)),  # repeated save
        (1, "B", 2, T0, 200, _body([], 5)),                             # early empty page
        (1, "B", 3, T0, 200, _body(["b9"], 5)),
    ]
    got = {r["sector"]: r for r in pg.ingest_run_summary(_pages(spark, rows)).collect()}
    assert (got["A"]["pages_read"], got["A"]["stop_reason"], got["A"]["total_missing"]) == (1, "total", True)
    assert (got["B"]["pages_read"], got["B"]["records"], got["B"]["stop_reason"]) == (2, 1, "empty_page")
    assert (got["B"]["failed_calls"], got["B"]["repeated_saves"]) == (1, 1)
    recs = pg.paginated_scan(_pages(spark, rows)).select("sector", "page", "pos").collect()
    assert sorted(tuple(r) for r in recs) == [("A", 1, 0), ("A", 1, 1), ("B", 1, 0)]


def test_missing_page_fails(spark):
    rows = [(1, "S", 1, T0, 200, _body(["x"], 5)), (1, "S", 2, T0, 504, None)]
    with pytest.raises(Exception, match="no successful response"):
        pg.paginated_scan(_pages(spark, rows)).collect()


def test_landing_rows_tagged_and_numbered(spark):
    rows = [(1, "B", 1, T0, 200, _body(["b1", "b2"], 2)), (1, "A", 1, T0, 200, _body(["a1"], 1))]
    got = pg.factor_landing_rows(_pages(spark, rows), 1, 100).orderBy("id").collect()
    assert [r["id"] for r in got] == [101, 102, 103]
    assert [json.loads(r["raw_data"])["id"] for r in got] == ["a1", "b1", "b2"]
    assert [json.loads(r["raw_data"])["_sector"] for r in got] == ["A", "B", "B"]
    assert all(r["sector"] == "S" for r in got)


def _factor_raw(spark, n):
    rows = []
    for i in range(1, n + 1):
        rec = {"id": f"f{i}", "activity_id": f"act{i % 7}", "unit_type": "Energy",
               "region": None if i % 10 == 0 else "US", "year": "2024" if i % 9 == 0 else 2024}
        if i % 11 == 0:
            rec.pop("year")
        rows.append((i, "Energy", json.dumps(rec), T0))
    rows.append((n + 1, "Energy", json.dumps({"id": "lower", "unit_type": "energy"}), T0))
    return spark.createDataFrame(rows, "id BIGINT, sector STRING, raw_data STRING, fetched_at TIMESTAMP")


def test_batches_of_100(spark):
    b = est.estimate_batches(_factor_raw(spark, 250), 1, 10**9).collect()
    sizes = {}
    for r in b:
        sizes[r["batch_no"]] = sizes.get(r["batch_no"], 0) + 1
    assert sizes == {1: 100, 2: 100, 3: 50}
    by_id = {r["id"]: (r["batch_no"], r["position"]) for r in b}
    assert by_id[1] == (1, 0) and by_id[101] == (2, 0) and by_id[250] == (3, 49)


def test_request_json_keeps_types_and_nulls(spark):
    reqs = {r["id"]: json.loads(r["request"]) for r in est.estimate_requests(_factor_raw(spark, 20)).collect()}
    assert 21 not in reqs
    assert reqs[9]["emission_factor"]["year"] == "2024"
    assert reqs[1]["emission_factor"]["year"] == 2024
    assert reqs[10]["emission_factor"]["region"] is None
    assert "year" in reqs[11]["emission_factor"] and reqs[11]["emission_factor"]["year"] is None
    assert reqs[1]["parameters"] == {"energy": 1000, "energy_unit": "kWh"}


def test_missing_activity_fails(spark):
    df = spark.createDataFrame([(1, None, '{"id": "x", "unit_type": "Energy"}', T0)],
                               "id BIGINT, sector STRING, raw_data STRING, fetched_at TIMESTAMP")
    with pytest.raises(Exception, match="no activity_id"):
        est.estimate_requests(df).collect()


def test_response_check_counts(spark):
    req = json.dumps([{"emission_factor": {"activity_id": a}} for a in ["a", "b", "c"]])
    res = json.dumps({"results": [{"emission_factor": {"activity_id": "a"}}, {"error": "x"},
                                  {"emission_factor": {"activity_id": "zz"}}]})
    rows = [(1, 1, T0, 504, req, None), (1, 1, T0 + dt.timedelta(seconds=1), 200, req, res),
            (1, 2, T0, 504, req, None)]
    df = spark.createDataFrame(rows, "run_id BIGINT, batch_no INT, posted_at TIMESTAMP, status INT, "
                                     "request STRING, response STRING")
    got = {r["batch_no"]: r for r in est.estimate_response_check(df).collect()}
    assert (got[1]["requested"], got[1]["returned"], got[1]["errors"], got[1]["mismatched"],
            got[1]["ok"]) == (3, 3, 1, 1, False)
    assert got[2]["returned"] is None and got[2]["ok"] is False
    with pytest.raises(Exception, match="no successful response"):
        est.estimate_landing_rows(df, 1, 0).collect()


def test_request_duplicates(spark):
    recs = [
        (1, {"id": "a", "activity_id": "x", "unit_type": "Energy", "region": "US", "year": 2020}),
        (2, {"id": "b", "activity_id": "x", "unit_type": "Energy", "region": "US", "year": 2020}),
        (3, {"id": "a", "activity_id": "x", "unit_type": "Energy", "region": "US", "year": 2020}),
        (4, {"id": "c", "activity_id": "x", "unit_type": "Energy", "region": "US", "year": "2020"}),
        (5, {"activity_id": "y", "unit_type": "Energy", "region": None, "year": 2021}),
        (6, {"activity_id": "y", "unit_type": "Energy", "region": None, "year": 2021}),
        (7, {"id": "d", "activity_id": "z", "unit_type": "Energy"}),
    ]
    df = spark.createDataFrame([(i, None, json.dumps(r), T0) for i, r in recs],
                               "id BIGINT, sector STRING, raw_data STRING, fetched_at TIMESTAMP")
    got = sorted((r["activity_id"], r["year_text"], tuple(r["record_ids"]), r["requests"])
                 for r in est.request_duplicates(df).collect())
    assert got == [("x", "2020", ("a", "b"), 3), ("y", "2021", (), 2)]


def test_unreadable_pages_fail_scans_of_any_length(spark):
    cut_off = F.concat(F.lit('{"total_results": 1, "results": ["'), F.repeat("sector", 17 << 20))
    short = _pages(spark, [(1, "S", 1, T0, 200, _body(["a"], 1)[:-1])])
    after = _pages(spark, [(1, "S", 1, T0, 200, _body(["a"], 1) + "{}")])
    for pages in (short, short.withColumn("body", cut_off), after):
        for read in (pg.paginated_scan, pg.ingest_run_summary):
            with pytest.raises(Exception, match="no successful response"):
                read(pages).select("run_id").collect()
        assert pg.flatten_results(pages).count() == 0
    # A later save of the same page that can be read takes its place.
    again = short.unionByName(_pages(spark, [(1, "S", 1, T0 + dt.timedelta(1), 200, _body(["b"], 1))]))
    assert [r["record"] for r in pg.paginated_scan(again).collect()] == ['{"id":"b","sector":"S"}']


def test_page_bodies_are_not_aggregated(spark, scratch):
    path = f"{scratch}/pages"
    rows = [(1, "S", 1, T0, 200, _body(["a"], 1))] * 2 + [(1, "S", 2, T0, 200, _body([], 1))]
    _pages(spark, rows).write.parquet(path)
    scan = pg.paginated_scan(spark.read.parquet(path))
    assert [r["page"] for r in scan.collect()] == [1]
    plan = scan._jdf.queryExecution().optimizedPlan().toString()
    assert not any("body#" in line for line in plan.splitlines() if "Aggregate" in line)
