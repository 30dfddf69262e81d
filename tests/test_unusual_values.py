"""Valid payloads and values that are easily lost, on small built rows."""

import datetime
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from carbonlake.functions import json as jf
from carbonlake.plans import reports, silver
from carbonlake.queries import loads
from carbonlake.sources import estimates, pages

NOW = datetime.datetime(2026, 1, 5)


def _landing(spark, payloads):
    return spark.createDataFrame([(i, "Energy", p, NOW) for i, p in enumerate(payloads)],
                                 "id BIGINT, sector STRING, raw_data STRING, fetched_at TIMESTAMP")


def test_repeated_keys_and_digits_in_factors(spark):
    rows = silver.parse_factors(_landing(spark, [
        '{"id": "a", "name": "first", "name": "last", "factor": 1.23456789012345678901e5}',
        '{"id": "b", "factor": 1e400}', '{"id": "c", "factor": 2E0}'])).collect()
    a, b, c = sorted(rows, key=lambda r: r["landing_id"])
    assert (a["reason"], a["name"]) == (None, "last")
    assert a["factor"] == Decimal("123456.789012345678901000")
    assert (b["reason"], c["factor"]) == ("bad_factor", 2)


def test_repeated_key_and_exponent_in_an_estimate(spark):
    item = ('{"co2e": 1.5, "co2e": 1.00000000000000000100e1, "emission_factor": {"id": "x"}, '
            '"activity_data": {"activity_value": 1e3}}')
    row = silver.parse_estimates(_landing(spark, [item])).first()
    assert (row["reason"], row["activity_value"]) == (None, 1000)
    assert row["co2e"] == Decimal("10.000000000000000010")


def _pages(spark, rows):
    return spark.createDataFrame([(1, "Energy", p, NOW, s, b) for p, s, b in rows],
                                 "run_id BIGINT, sector STRING, page INT, fetched_at TIMESTAMP, "
                                 "status INT, body STRING")


def _body(*records, total):
    return '{"results": [%s], "total_results": %d}' % (", ".join(records), total)


def test_page_scan_keeps_repeated_keys_and_skips_page_zero(spark):
    saved = _pages(spark, [(0, 200, _body('{"id": 0}', total=3)),
                           (1, 200, _body('{"id": 1, "id": 2}', '{"id": 3}', total=3)),
                           (2, 200, _body('{"id": 4}', total=3))])
    found = pages.paginated_scan(saved).orderBy("page", "pos").collect()
    assert [json.loads(r["record"])["id"] for r in found] == [2, 3, 4]


def test_run_summary_fails_on_a_missing_page(spark):
    saved = _pages(spark, [(1, 200, _body('{"id": 1}', total=3)), (2, 500, "{}")])
    with pytest.raises(PySparkException, match="page 2"):
        pages.ingest_run_summary(saved).collect()


def test_batch_response_with_a_repeated_key(spark):
    saved = spark.createDataFrame(
        [(1, 1, NOW, 200, "[{}, {}]", '{"results": [{"co2e": 1, "co2e": 2}, {"co2e": 3}]}')],
        "run_id BIGINT, batch_no INT, posted_at TIMESTAMP, status INT, request STRING, response STRING")
    assert estimates.response_items(saved).count() == 2


def test_whole_numbers_are_integers_at_any_length(spark):
    values = ["7", "123456789012345678901", "9" * 46, "1.5", "100000000000000000000.0", "1e3"]
    rows = spark.createDataFrame([(i, '{"a": %s}' % v) for i, v in enumerate(values)],
                                 "i INT, raw_data STRING")
    got = jf.read_fields(rows, ["i"], "a: VARIANT", lambda v: {"t": jf.type_name(v["a"], "a")})
    assert [r["t"] for r in got.orderBy("i").collect()] == ["integer"] * 3 + ["number"] * 3
