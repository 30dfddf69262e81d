"""Restated reports, withdrawn sources and proxy factors against plain versions."""

import collections
import math

from pyspark.sql import functions as F

from carbonlake.model import EmissionsModel
from carbonlake.plans import reports, silver
from carbonlake.queries import corrections
from carbonlake.sources.landing import Landing
from comparing import plan_text
from conftest import data_dir

D = data_dir("sf0.001")
KEYS = corrections.REPORT_KEYS


def _means(summary):
    return {tuple(r[k] for k in KEYS): (r["mean_of_means"], r["n"]) for r in summary.groupBy(*KEYS).agg(
        F.avg("avg_co2e").alias("mean_of_means"), F.sum("record_count").alias("n")).collect()}


def _same(got, before, after):
    assert {k for k, _ in got.items()} == before.keys() | after.keys()
    for k, row in got.items():
        for (avg, facts), side in zip((row[:2], row[2:]), (before, after)):
            want, n = side.get(k, (None, 0))
            assert facts == n and (avg is want or math.isclose(avg, want, rel_tol=1e-9))


def test_restatement_takes_the_latest_landing(spark):
    landing = Landing(spark, D)
    backwards = landing.with_tables(**{t: landing.table(t).withColumn("id", -F.col("id"))
                                       for t in ("factor_raw", "estimate_raw")})
    got = {tuple(r)[:3]: (r["reported_avg"], r["reported_facts"], r["restated_avg"], r["restated_facts"])
           for r in corrections.report_restatement(spark, D).collect()}
    _same(got, _means(EmissionsModel(landing).summary), _means(EmissionsModel(backwards).summary))


def test_withdrawal_leaves_what_the_remaining_rows_give(spark):
    landing = Landing(spark, D)
    source = silver.silver_estimates(landing.estimate_raw).groupBy("source").count().orderBy(
        F.desc("count")).first()["source"]
    gone = {t: silver.parse_fields(landing.table(t), {"s": p}).where(F.col("s") == source)
            .select(F.col("landing_id").alias("id"))
            for t, p in (("factor_raw", "$.source"), ("estimate_raw", "$.emission_factor.source"))}
    rest = landing.with_tables(**{t: landing.table(t).join(g, "id", "left_anti") for t, g in gone.items()})
    got = {tuple(r)[:3]: (r["avg_before"], r["facts_before"], r["avg_after"], r["facts_after"])
           for r in corrections.source_withdrawal(spark, D, source).collect()}
    before = _means(EmissionsModel(landing).summary)
    assert before != _means(EmissionsModel(rest).summary)
    _same(got, before, _means(EmissionsModel(rest).summary))


def test_withdrawal_keeps_other_rows_without_a_shuffle(spark):
    # Payloads made up for the test.
    payloads = ['{"source": "A"}', '{"source": "B"}', '{"source": null}', "{}", "no JSON", '{"source": "\\u0041"}']
    rows = spark.createDataFrame(list(enumerate(payloads)), "id BIGINT, raw_data STRING")
    left = corrections.without_source(rows, "factor_raw", "A")
    assert sorted(map(tuple, left.collect())) == list(enumerate(payloads))[1:5]
    assert "Exchange" not in plan_text(left)


def test_proxy_factors_take_the_closest_facts(spark):
    m = EmissionsModel.at(spark, D)
    facts = collections.defaultdict(list)
    for r in m.star.withColumn("x", reports.intensity()).where(
            "x IS NOT NULL AND co2e_unit = 'kg' AND activity_unit = 'kWh'").collect():
        facts[r["country_name"], r["sector_name"], r["year"]].append(r["x"])
        facts[None, r["sector_name"], r["year"]].append(r["x"])
    rows = corrections.proxy_factors(spark, D).collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows)
    seen = collections.Counter()
    for r in rows:
        c, s, y = r["country_name"], r["sector_name"], r["year"]
        other = sorted((abs(k[2] - y), k[2]) for k in facts if k[:2] == (c, s))
        basis, at = (("own", (c, s, y)) if (c, s, y) in facts else
                     ("other_year", (c, s, other[0][1])) if other else
                     ("all_countries", (None, s, y)) if (None, s, y) in facts else ("none", None))
        used = facts.get(at, [])
        assert (r["basis"], r["facts"], r["factor_year"]) == (basis, len(used), at[2] if at else None)
        assert r["factor"] is None if not used else math.isclose(r["factor"], sum(used) / len(used),
                                                                 rel_tol=1e-9)
        seen[basis] += 1
    assert seen["own"] and seen["none"] + seen["all_countries"]
