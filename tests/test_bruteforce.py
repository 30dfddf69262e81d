"""Queries against plain-Python versions computed from the same tables."""

import decimal
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from carbonlake.queries import audits, landing
from conftest import data_dir

FOLDERS = ["odd", "sf0.01"]


def table(folder, name):
    return pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pylist()


def loads_exact(text):
    try:
        return json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    except (ValueError, TypeError):
        return None


def canon(v):
    """JSON value with numbers compared by value and object keys unordered."""
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, list):
        return ("[",) + tuple(canon(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize())
    return v


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def chosen_pages(folder):
    best = {}
    for r in table(folder, "factor_pages"):
        if r["status"] != 200:
            continue
        k = (r["run_id"], r["sector"], r["page"])
        cand = (naive(r["fetched_at"]), r["body"])
        if k not in best or cand < best[k]:
            best[k] = cand
    return best


def scan(folder, cap=9_999_999):
    pages = chosen_pages(folder)
    sectors = defaultdict(dict)
    for (run, sector, page), v in pages.items():
        sectors[(run, sector)][page] = v
    out = {}
    for key, ps in sectors.items():
        recs, p = [], 1
        while True:
            if p not in ps:
                out[key] = None
                break
            body = loads_exact(ps[p][1]) or {}
            res = body.get("results") or []
            recs.extend((p, i, x, ps[p][0]) for i, x in enumerate(res))
            total = body.get("total_results")
            if len(recs) >= cap or len(recs) >= (total or 0) or not res:
                out[key] = (recs, p, total is None)
                break
            p += 1
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_paginated_scan(spark, folder):
    want = []
    for (run, sector), v in scan(folder).items():
        assert v is not None
        want += [(run, sector, p, i, canon(x)) for p, i, x, _ in v[0]]
    got = [(r["run_id"], r["sector"], r["page"], r["pos"], canon(loads_exact(r["record"])))
           for r in landing.paginated_scan(spark, data_dir(folder)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_run_summary(spark, folder):
    rows = table(folder, "factor_pages")
    got = {(r["run_id"], r["sector"]): r for r in landing.ingest_run_summary(spark, data_dir(folder)).collect()}
    for key, (recs, last, missing) in scan(folder).items():
        g = got[key]
        assert (g["pages_read"], g["records"], g["total_missing"]) == (last, len(recs), missing)
        mine = [r for r in rows if (r["run_id"], r["sector"]) == key]
        assert g["failed_calls"] == sum(1 for r in mine if r["status"] != 200)
        ok = [r["page"] for r in mine if r["status"] == 200]
        assert g["repeated_saves"] == len(ok) - len(set(ok))


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_results(spark, folder):
    seen, want = set(), []
    for r in table(folder, "factor_pages"):
        k = (r["run_id"], r["sector"], r["page"], r["body"])
        if r["status"] != 200 or k in seen:
            continue
        seen.add(k)
        body = loads_exact(r["body"])
        if not isinstance(body, dict):
            continue
        for i, x in enumerate(body.get("results") or []):
            rid = x.get("id") if isinstance(x, dict) else None
            want.append((r["run_id"], r["sector"], r["page"], i, canon(x),
                         None if rid is None else str(rid)))
    got = [(r["run_id"], r["sector"], r["page"], r["pos"], canon(loads_exact(r["record"])), r["record_id"])
           for r in landing.flatten_results(spark, data_dir(folder)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bronze_factor_ingest(spark, folder):
    start = max(r["id"] for r in table(folder, "factor_raw"))
    recs = []
    for (run, sector), (rs, _, _) in scan(folder).items():
        if run == 1:
            recs += [(sector, p, i, x, ts) for p, i, x, ts in rs]
    recs.sort(key=lambda t: (t[0].encode(), t[1], t[2]))
    want = []
    for n, (sector, _, _, x, ts) in enumerate(recs, start=1):
        tagged = dict(x)
        tagged["_sector"] = sector
        want.append((start + n, x.get("sector"), canon(tagged), ts))
    got = [(r["id"], r["sector"], canon(loads_exact(r["raw_data"])), r["fetched_at"])
           for r in landing.bronze_factor_ingest(spark, data_dir(folder), run_id=1).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def chosen_batches(folder):
    best = {}
    for r in table(folder, "estimate_responses"):
        if r["status"] != 200 or r["response"] is None:
            continue
        k = (r["run_id"], r["batch_no"])
        cand = (naive(r["posted_at"]), r["response"], r["request"])
        if k not in best or cand < best[k]:
            best[k] = cand
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_bronze_estimate_ingest(spark, folder):
    start = max(r["id"] for r in table(folder, "estimate_raw"))
    want, n = [], 0
    for (run, batch), (ts, resp, _) in sorted(chosen_batches(folder).items()):
        if run != 1:
            continue
        for item in (loads_exact(resp) or {}).get("results") or []:
            n += 1
            ef = item.get("emission_factor") if isinstance(item, dict) else None
            aid = ef.get("activity_id") if isinstance(ef, dict) else None
            want.append((start + n, aid, canon(item), ts))
    got = [(r["id"], r["activity_id"], canon(loads_exact(r["raw_data"])), r["fetched_at"])
           for r in landing.bronze_estimate_ingest(spark, data_dir(folder), run_id=1).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_estimate_response_check(spark, folder):
    rows = table(folder, "estimate_responses")
    chosen = chosen_batches(folder)
    runs = defaultdict(int)
    first_req = {}
    for r in rows:
        runs[r["run_id"]] = max(runs[r["run_id"]], r["batch_no"])
        k = (r["run_id"], r["batch_no"])
        cand = (naive(r["posted_at"]), r["request"])
        if k not in first_req or cand < first_req[k]:
            first_req[k] = cand
    want = []
    for run, top in runs.items():
        for b in range(1, top + 1):
            if (run, b) in chosen:
                _, resp, req = chosen[(run, b)]
                q = loads_exact(req) or []
                res = (loads_exact(resp) or {}).get("results") or []
                errors = sum(1 for it in res if not isinstance(it, dict) or it.get("emission_factor") is None)
                mism = 0
                for i in range(min(len(q), len(res))):
                    ef = res[i].get("emission_factor") if isinstance(res[i], dict) else None
                    if ef is not None and ef.get("activity_id") != q[i]["emission_factor"].get("activity_id"):
                        mism += 1
                want.append((run, b, len(q), len(res), errors, mism, len(q) == len(res) and mism == 0))
            else:
                req = first_req.get((run, b), (None, None))[1]
                q = (loads_exact(req) or []) if req else []
                want.append((run, b, len(q), None, 0, 0, False))
    got = [tuple(r) for r in landing.estimate_response_check(spark, data_dir(folder)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_payloads(spark, folder):
    want = []
    for name in ("factor_raw", "estimate_raw"):
        first = {}
        for r in sorted(table(folder, name), key=lambda r: r["id"]):
            v = loads_exact(r["raw_data"])
            if v is None:
                continue
            k = canon(v)
            if k in first:
                want.append((name, r["id"], first[k]))
            else:
                first[k] = r["id"]
    got = [tuple(r) for r in audits.duplicate_payloads(spark, data_dir(folder)).collect()]
    assert sorted(got) == sorted(want)


EXPECTED = {"id": "string", "activity_id": "string", "name": "string", "sector": "string",
            "category": "string", "source": "string", "region": "string", "unit_type": "string",
            "unit": "string", "access_type": "string", "_sector": "string", "year": "integer",
            "year_released": "integer", "factor": "number", "uncertainty": "number",
            "scopes": "array", "supported_calculation_methods": "array",
            "data_quality_flags": "array", "constituent_gases": "object"}


def json_type(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, decimal.Decimal):
        return "integer" if v == v.to_integral_value() and "." not in str(v) and "E" not in str(v).upper() else "number"
    return {str: "string", list: "array", dict: "object"}[type(v)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_schema_check(spark, folder):
    want = []
    for r in table(folder, "factor_raw"):
        v = loads_exact(r["raw_data"])
        if not isinstance(v, dict):
            want.append((r["id"], "", "invalid"))
            continue
        for f, exp in EXPECTED.items():
            if v.get(f) is None:
                continue
            t = json_type(v[f])
            if t != exp and not (exp == "number" and t == "integer"):
                want.append((r["id"], f, t))
    got = [tuple(r) for r in audits.payload_schema_check(spark, data_dir(folder)).collect()]
    assert sorted(got) == sorted(want)


TEXT = ["activity_id", "name", "sector", "category", "source", "region", "unit_type", "unit"]
Q18 = decimal.Decimal("1e-18")


def typed_factor(v):
    """The silver typing rules in plain Python; None when refused."""
    if not isinstance(v, dict) or v.get("id") is None:
        return None
    y = v.get("year")
    if y is None:
        year = None
    elif isinstance(y, decimal.Decimal) and "." not in str(y) and "E" not in str(y).upper():
        year = int(y)
    elif isinstance(y, str) and y.strip().lstrip("+-").isdigit():
        year = int(y)
    else:
        return None
    if year is not None and not -2**31 <= year < 2**31:
        return None
    f = v.get("factor")
    if f is None:
        factor = None
    elif isinstance(f, (decimal.Decimal, str)) and not isinstance(f, bool):
        try:
            factor = decimal.Decimal(str(f).strip()).quantize(Q18, rounding=decimal.ROUND_HALF_UP)
        except (decimal.InvalidOperation, ValueError):
            return None
        if not factor.is_finite() or abs(factor) >= decimal.Decimal(10) ** 18:
            return None
    else:
        return None
    out = {k: v.get(k) for k in TEXT}
    out.update(id=v["id"], year=year, factor=factor)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_factor_revisions(spark, folder):
    rows = sorted(table(folder, "factor_raw"), key=lambda r: r["id"])
    first, want = {}, []
    order = ["activity_id", "name", "sector", "category", "source", "region", "year", "unit_type",
             "unit", "factor"]
    for r in rows:
        t = typed_factor(loads_exact(r["raw_data"]))
        if t is None:
            continue
        if t["id"] not in first:
            first[t["id"]] = (r["id"], t)
            continue
        wid, w = first[t["id"]]
        changed = [f for f in order if t[f] != w[f]]
        if changed:
            want.append((t["id"], wid, r["id"], tuple(changed)))
    got = [(r["record_id"], r["winner_id"], r["landing_id"], tuple(r["changed"]))
           for r in audits.factor_revisions(spark, data_dir(folder)).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_factor_payload_fields(spark, folder):
    winners = {}
    for r in sorted(table(folder, "factor_raw"), key=lambda r: r["id"]):
        v = loads_exact(r["raw_data"])
        t = typed_factor(v)
        if t is not None and t["id"] not in winners:
            winners[t["id"]] = v
    got = {r["id"]: r for r in audits.factor_payload_fields(spark, data_dir(folder)).collect()}
    assert set(got) == set(winners)
    for rid, v in winners.items():
        g = got[rid]
        gases = v.get("constituent_gases") or {}
        for k in ("co2", "ch4", "n2o", "co2e_total"):
            assert (g[k] is None) == (gases.get(k) is None)
            if gases.get(k) is not None:
                assert abs(g[k] - float(gases[k])) <= 1e-12 * max(1.0, abs(float(gases[k])))
        for k in ("scopes", "supported_calculation_methods", "data_quality_flags"):
            assert g[k] == v.get(k)
        assert g["description"] == v.get("description")
        assert g["requested_sector"] == v.get("_sector")
        assert g["data_version_status"] == (v.get("data_version") or {}).get("status")


@pytest.mark.parametrize("folder", FOLDERS)
def test_sector_fanout_and_page_lookup(spark, folder):
    want = []
    for (run, sector), (recs, _, _) in scan(folder).items():
        if run != 1:
            continue
        for p, i, x, _ in recs:
            tagged = dict(x)
            tagged["_sector"] = sector
            want.append((sector, p, i, x.get("sector"), canon(tagged)))
    got = [(r["requested_sector"], r["page"], r["pos"], r["record_sector"], canon(loads_exact(r["tagged"])))
           for r in landing.sector_fanout(spark, data_dir(folder), run_id=1).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    body = loads_exact(chosen_pages(folder)[(1, "Energy", 1)][1])
    look = landing.factor_page_lookup(spark, data_dir(folder), 1, "Energy", 1).orderBy("pos").collect()
    assert [canon(loads_exact(r["record"])) for r in look] == [canon(x) for x in body["results"]]
    assert all(r["total_results"] == body.get("total_results") for r in look)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_activities(spark, folder):
    from carbonlake.queries import profiling
    counts = defaultdict(int)
    for r in table(folder, "factor_raw"):
        v = loads_exact(r["raw_data"])
        if isinstance(v, dict) and v.get("activity_id") is not None:
            counts[v["activity_id"]] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = [(r["rank"], r["activity_id"], r["est_rows"])
           for r in profiling.approx_top_activities(spark, data_dir(folder)).orderBy("rank").collect()]
    assert got == [(i + 1, a, float(n)) for i, (a, n) in enumerate(ranked)]


def test_stream_landing_of_all_runs(spark):
    from carbonlake.queries import streams
    folder = "sf0.1"
    start = max(r["id"] for r in table(folder, "factor_raw"))
    by_run = defaultdict(list)
    for (run, sector), (recs, _, _) in scan(folder).items():
        by_run[run] += [(sector, p, i, x, ts) for p, i, x, ts in recs]
    want, n = [], start
    for run in sorted(by_run):
        for sector, _, _, x, ts in sorted(by_run[run], key=lambda t: (t[0].encode(), t[1], t[2])):
            n += 1
            tagged = dict(x)
            tagged["_sector"] = sector
            want.append((n, x.get("sector"), canon(tagged), ts))
    got = [(r["id"], r["sector"], canon(loads_exact(r["raw_data"])), r["fetched_at"])
           for r in streams.stream_bronze_factor_ingest(spark, data_dir(folder)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_duplicate_payloads_reads_payloads_once(spark, scratch):
    payloads = ['{"a": 1, "b": 20}', '{"b": 2e1, "a": 1.0}', '{"a": 1}', "no JSON", "no JSON"]
    for name in ("factor_raw", "estimate_raw"):
        spark.createDataFrame(list(enumerate(payloads)), "id BIGINT, raw_data STRING").write.parquet(
            f"{scratch}/{name}.parquet")
    repeats = audits.duplicate_payloads(spark, scratch)
    assert sorted(map(tuple, repeats.collect())) == [("estimate_raw", 1, 0), ("factor_raw", 1, 0)]
    assert repeats.inputFiles() and not [f for f in repeats.inputFiles() if scratch in f]
