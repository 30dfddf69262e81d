"""Versions, run differences and report history against plain versions of them."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from carbonlake.functions import json as jf
from carbonlake.model import EmissionsModel
from carbonlake.operators.versions import versions
from carbonlake.plans import silver
from carbonlake.queries import history
from carbonlake.sources import pages as pg
from comparing import diff_rows
from conftest import data_dir


def test_versions_of_a_record_that_fills_many_slices(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "hot", "b", "c"]), i, rng.choice([None, 1, 1, 2]))
            for i in rng.sample(range(1000), 400)]
    want, state = [], {}
    for key, i, value in sorted(rows, key=lambda r: r[1]):
        last = state.get(key)
        if last and last[2] == value:
            last[5] += 1
            continue
        if last:
            last[4] = i
        state[key] = [key, i, value, last[3] + 1 if last else 1, None, 1]
        want.append(state[key])
    df = spark.createDataFrame(rows, "k STRING, i BIGINT, v INT")
    for slice_ids in (7, 1_000_000):
        got = versions(df, "k", "i", ["v"], slice_ids=slice_ids).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_report_history_equals_a_report_for_every_month(spark):
    m = EmissionsModel.at(spark, data_dir("sf0.001"))
    raw = m.landing
    months = sorted({r[0] for t in (raw.factor_raw, raw.estimate_raw)
                     for r in t.select(F.trunc(F.to_date("fetched_at"), "month")).distinct().collect()})
    want, before = [], {}
    for month in months:
        end = (month + dt.timedelta(days=32)).replace(day=1)
        seen = EmissionsModel(raw.with_tables(
            factor_raw=raw.factor_raw.where(F.col("fetched_at") < F.lit(end)),
            estimate_raw=raw.estimate_raw.where(F.col("fetched_at") < F.lit(end))))
        rows = seen.summary.groupBy("country_name", "sector_name", "year").agg(
            F.avg("avg_co2e"), F.sum("record_count")).collect()
        want += [(month, *r, before.get(tuple(r[:3]))) for r in rows]
        before = {tuple(r[:3]): r[3] for r in rows}
    got = history.monthly_report_history(spark, data_dir("sf0.001")).collect()
    assert len(months) > 3
    assert diff_rows(got, want) == []


def test_run_differences(spark):
    d = data_dir("odd")
    raw = EmissionsModel.at(spark, d).landing
    stored = {r[0] for r in silver.silver_factors(raw.factor_raw).select("id").collect()}
    runs = {r[0]: {} for r in raw.factor_pages.select("run_id").distinct().collect()}
    for r in sorted(pg.paginated_scan(raw.factor_pages).collect(),
                    key=lambda r: (r["sector"], r["page"], r["pos"])):
        rec = json.loads(r["record"])
        rec.pop("_sector", None)
        if rec.get("id") is not None:
            runs[r["run_id"]].setdefault(str(rec["id"]), rec)
    want, old = [], {}
    for run in sorted(runs):
        now = runs[run]
        for i in old.keys() | now.keys():
            change = ("added" if i not in old else "withdrawn" if i not in now
                      else "changed" if old[i] != now[i] else None)
            if change:
                want.append((run, i, change, (now.get(i) or old[i]).get("sector"), i in stored))
        old = now
    assert diff_rows(history.catalog_run_diff(spark, d).collect(), want) == []


def test_compacting_changes_nothing_later(spark):
    m = EmissionsModel.at(spark, data_dir("odd"))
    raw = m.landing
    factors, kept = history.compacted(raw.factor_raw, "sector", "factor_raw")
    estimates, _ = history.compacted(raw.estimate_raw, "activity_id", "estimate_raw")
    assert factors.schema == raw.factor_raw.schema
    assert kept.agg(F.sum("copies")).first()[0] == raw.factor_raw.count()
    assert history.compacted(factors, "sector", "again")[1].where("copies > 1").isEmpty()
    after = EmissionsModel(raw.with_tables(factor_raw=factors, estimate_raw=estimates))
    for name in ("silver_regions", "silver_factors", "silver_estimates", "star"):
        assert diff_rows(getattr(after, name).collect(), getattr(m, name).collect()) == []


def test_numbers_equal_by_value_have_one_canonical_text(spark):
    # Made-up texts: each line holds the same JSON value in several forms.
    same = [['{"a":1e2,"b":"1e2, 1.0"}', '{"b":"1e2, 1.0","a":100}', '{"a":100.0,"b":"1e2, 1.0"}'],
            ["[1e10,0.5]", "[10000000000,5e-1]"], ["[0.00001]", "[1e-5]"], ["-1.5e1", "-15"],
            ["[1e300]", "[10e299]"], ['["\\"1.0E5",1e0]', '["\\"1.0E5",1]'], ["[101]"], ["[1.001]"],
            ["[1e-20]", "[0.00000000000000000001]"], ["[-25e-3]", "[-0.0250]"], ["[1.0]", "[1]"]]
    rows = [(i, t) for i, texts in enumerate(same) for t in texts]
    got = (spark.createDataFrame(rows, "i INT, t STRING")
           .select("i", jf.canonical(jf.parse("t")).alias("c")).distinct().collect())
    assert len(got) == len(same) == len({r["c"] for r in got})
    assert '{"a":100,"b":"1e2, 1.0"}' in {r["c"] for r in got}
