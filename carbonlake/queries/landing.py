"""Queries over saved service responses and the landing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake import ingest, jobs
from carbonlake.plans import reports
from carbonlake.queries.loads import workspace
from carbonlake.sources import estimates as est
from carbonlake.sources import pages as pg
from carbonlake.sources.landing import Landing
from carbonlake.warehouse import Warehouse

DEFAULT_RUN = 1


def factor_page_lookup(spark: SparkSession, landing_dir: str, run_id: int = DEFAULT_RUN,
                       sector: str = "Energy", page: int = 1) -> DataFrame:
    """Records of one saved search page."""
    return pg.factor_page_lookup(Landing(spark, landing_dir).factor_pages, run_id, sector, page)


def paginated_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Records each sector's scan collects, under the client's stop rules."""
    return pg.paginated_scan(Landing(spark, landing_dir).factor_pages)


def ingest_run_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per run and sector: pages read, records, failures, repeats, stop reason."""
    return pg.ingest_run_summary(Landing(spark, landing_dir).factor_pages)


def sector_fanout(spark: SparkSession, landing_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """All sectors of a run scanned and concatenated, tagged with the requested sector."""
    return pg.sector_fanout(Landing(spark, landing_dir).factor_pages, run_id)


def flatten_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every record of every successful saved page, without stop rules."""
    return pg.flatten_results(Landing(spark, landing_dir).factor_pages)


def energy_factors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed factor records whose unit type is exactly Energy."""
    return est.energy_factors(Landing(spark, landing_dir).factor_raw)


def estimate_requests(spark: SparkSession, landing_dir: str,
                      data_version: str = est.DEFAULT_DATA_VERSION) -> DataFrame:
    """One estimate request per Energy factor landing row."""
    return est.estimate_requests(Landing(spark, landing_dir).factor_raw, data_version)


def estimate_batches(spark: SparkSession, landing_dir: str, from_id: int = 0,
                     to_id: int = 2**62, data_version: str = est.DEFAULT_DATA_VERSION) -> DataFrame:
    """Requests of a landing id range cut into ordered batches of 100."""
    return est.estimate_batches(Landing(spark, landing_dir).factor_raw, from_id, to_id, data_version)


def request_duplicates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Identical requests sent for different factor records."""
    return est.request_duplicates(Landing(spark, landing_dir).factor_raw)


def estimate_response_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each saved batch response checked against its request."""
    return est.estimate_response_check(Landing(spark, landing_dir).estimate_responses)


def _seeded(spark, landing_dir, name) -> tuple[Warehouse, Landing]:
    """A workspace whose landing tables hold the folder's landing rows."""
    wh = workspace(spark, name)
    landing = Landing(spark, landing_dir)
    wh.append("landing", "factor_raw", landing.factor_raw)
    wh.append("landing", "estimate_raw", landing.estimate_raw)
    return wh, landing


def bronze_factor_ingest(spark: SparkSession, landing_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """One run's saved pages appended as factor landing rows; returns the rows appended."""
    wh, landing = _seeded(spark, landing_dir, "factor-ingest")
    start = wh.max_id("landing", "factor_raw", "id")
    ingest.land_factor_run(wh, landing, run_id)
    return wh.table("landing", "factor_raw").filter(F.col("id") > start)


def bronze_estimate_ingest(spark: SparkSession, landing_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """One run's saved batch responses appended as estimate landing rows."""
    wh, landing = _seeded(spark, landing_dir, "estimate-ingest")
    start = wh.max_id("landing", "estimate_raw", "id")
    ingest.land_estimate_run(wh, landing, run_id)
    return wh.table("landing", "estimate_raw").filter(F.col("id") > start)


def bronze_run(spark: SparkSession, landing_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Land one run (factors, then estimates), all-or-nothing; rows appended per table."""
    wh, landing = _seeded(spark, landing_dir, "bronze-run")
    return ingest.bronze_run(wh, landing, run_id)


def end_to_end_refresh(spark: SparkSession, landing_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Land a run, load silver and gold from empty, and return the default
    country report over the refreshed view."""
    wh, landing = _seeded(spark, landing_dir, "refresh")
    ingest.bronze_run(wh, landing, run_id)
    jobs.run_silver(wh, ingest.stored_landing(wh, landing))
    jobs.run_gold(wh)
    return reports.country_report(wh.view())
