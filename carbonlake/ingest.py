"""Landing jobs: saved service responses appended to the landing tables.

A run is landed all-or-nothing: before anything is written, every page the
scan needs and every estimate batch of the run must have a successful saved
response.  Factor rows are appended first, then estimate rows; new landing
ids continue after the largest stored id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlake.sources import estimates as est
from carbonlake.sources import pages as pg
from carbonlake.sources.landing import Landing
from carbonlake.warehouse import Warehouse


SHOWN_MISSING = 20


def missing_responses(landing: Landing, run_id: int) -> tuple[int, list[str]]:
    """How many needed pages and batches of a run have no successful response,
    and the first ``SHOWN_MISSING`` of them in words."""
    plan = pg.scan_plan(landing.factor_pages.filter(F.col("run_id") == run_id))
    bad_pages = (plan.filter(F.col("stop_page").isNull())
                     .select(F.concat(F.lit("sector "), F.col("sector"), F.lit(" page "),
                                      F.col("first_gap").cast("string")).alias("m")))
    status = est.batch_status(landing.estimate_responses.filter(F.col("run_id") == run_id))
    bad_batches = status.filter(~F.col("ok")).select(
        F.concat(F.lit("batch "), F.col("batch_no").cast("string")).alias("m"))
    bad = bad_pages.unionByName(bad_batches)
    return bad.count(), [r["m"] for r in bad.orderBy("m").limit(SHOWN_MISSING).collect()]


def land_factor_run(wh: Warehouse, landing: Landing, run_id: int) -> int:
    """Append one run's scanned records to the factor landing table."""
    start = wh.max_id("landing", "factor_raw", "id")
    rows = pg.factor_landing_rows(landing.factor_pages, run_id, start)
    return wh.append("landing", "factor_raw", rows)


def land_estimate_run(wh: Warehouse, landing: Landing, run_id: int) -> int:
    """Append one run's result items to the estimate landing table; no write
    when the run has no items."""
    start = wh.max_id("landing", "estimate_raw", "id")
    rows = est.estimate_landing_rows(landing.estimate_responses, run_id, start)
    if rows.isEmpty():
        return 0
    return wh.append("landing", "estimate_raw", rows)


def bronze_run(wh: Warehouse, landing: Landing, run_id: int) -> DataFrame:
    """Land one extraction run; returns rows appended per landing table."""
    count, missing = missing_responses(landing, run_id)
    if count:
        raise pg.MissingResponseError(
            f"run {run_id} cannot be landed; {count} missing: {', '.join(missing)}")
    n_f = land_factor_run(wh, landing, run_id)
    n_e = land_estimate_run(wh, landing, run_id)
    return wh.spark.createDataFrame([("factor_raw", n_f), ("estimate_raw", n_e)],
                                    "table_name STRING, rows_appended BIGINT")


def stored_landing(wh: Warehouse, landing: Landing) -> Landing:
    """``landing`` with its two landing tables read from the warehouse."""
    return landing.with_tables(factor_raw=wh.table("landing", "factor_raw"),
                               estimate_raw=wh.table("landing", "estimate_raw"))
