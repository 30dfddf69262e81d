"""Streaming jobs run to completion over the landing folder's tables.

Each function reads landing tables as file streams, runs the streaming job
with ``availableNow`` (process everything present, then stop) against a
fresh warehouse, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE
from carbonlake.jobs import stored_star
from carbonlake.plans import silver
from carbonlake.queries.loads import workspace
from carbonlake.sources.landing import (ESTIMATE_RAW_SCHEMA, FACTOR_RAW_SCHEMA, Landing,
                                        read_stream)
from carbonlake.streaming import jobs as sj


def _cp(wh, name: str) -> str:
    return f"{wh.root.rstrip('/')}/checkpoints/{name}"


def _out(wh, name: str) -> str:
    return f"{wh.root.rstrip('/')}/streams/{name}"


def stream_silver_factors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver factors maintained from the factor landing stream."""
    wh = workspace(spark, "stream-silver-factors")
    landing = Landing(spark, landing_dir)
    s = read_stream(spark, landing_dir, "factor_raw", FACTOR_RAW_SCHEMA)
    sj.silver_factors_stream(wh, landing, s, _cp(wh, "silver_factors")).awaitTermination()
    return wh.table("silver", "emission_factors").select(*silver.FACTOR_COLUMNS)


def stream_silver_estimates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver estimates maintained from the estimate landing stream."""
    wh = workspace(spark, "stream-silver-estimates")
    landing = Landing(spark, landing_dir)
    s = read_stream(spark, landing_dir, "estimate_raw", ESTIMATE_RAW_SCHEMA)
    sj.silver_estimates_stream(wh, landing, s, _cp(wh, "silver_estimates")).awaitTermination()
    return wh.table("silver", "estimates").select(*silver.ESTIMATE_COLUMNS)


def _emissions(spark, landing_dir, name, system_code):
    wh = workspace(spark, name)
    landing = Landing(spark, landing_dir)
    f = read_stream(spark, landing_dir, "factor_raw", FACTOR_RAW_SCHEMA)
    e = read_stream(spark, landing_dir, "estimate_raw", ESTIMATE_RAW_SCHEMA)
    sj.emissions_stream(wh, landing, f, e, _cp(wh, "emissions"), system_code).awaitTermination()
    return wh


def stream_emissions_fact(spark: SparkSession, landing_dir: str,
                          system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Star rows of the fact kept current while both landing tables stream in."""
    return stored_star(_emissions(spark, landing_dir, "stream-fact", system_code))


def stream_co2e_summary(spark: SparkSession, landing_dir: str,
                        system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """The summary view maintained by a stateful aggregation over streamed facts."""
    wh = _emissions(spark, landing_dir, "stream-summary", system_code)
    sink = _out(wh, "summary")
    sj.summary_stream(wh, _cp(wh, "summary"), sink).awaitTermination()
    return sj.current_summary(spark, sink)


def stream_hourly_fetch_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hourly landing volume per sector from the factor landing stream."""
    wh = workspace(spark, "stream-hourly")
    s = read_stream(spark, landing_dir, "factor_raw", FACTOR_RAW_SCHEMA)
    sink = _out(wh, "hourly")
    sj.hourly_fetch_counts_stream(s, _cp(wh, "hourly"), sink).awaitTermination()
    return sj.current_hourly_counts(spark, sink)


def stream_late_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing rows more than a day behind the newest earlier landing time."""
    wh = workspace(spark, "stream-late")
    f = read_stream(spark, landing_dir, "factor_raw", FACTOR_RAW_SCHEMA)
    e = read_stream(spark, landing_dir, "estimate_raw", ESTIMATE_RAW_SCHEMA)
    sink = _out(wh, "late_rows")
    sj.late_rows_stream(spark, f, e, _cp(wh, "late"), sink, _out(wh, "late_state")).awaitTermination()
    return spark.read.schema(sj.LATE_SCHEMA).parquet(sink)


def stream_bronze_factor_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Factor landing rows appended as saved search runs stream in."""
    wh = workspace(spark, "stream-bronze")
    landing = Landing(spark, landing_dir)
    wh.append("landing", "factor_raw", landing.factor_raw)
    start = wh.max_id("landing", "factor_raw", "id")
    s = read_stream(spark, landing_dir, "factor_pages", sj.PAGES_SCHEMA)
    sj.bronze_factor_stream(wh, s, _cp(wh, "bronze")).awaitTermination()
    sj.land_runs(wh, complete_input=True)
    return wh.table("landing", "factor_raw").filter(F.col("id") > start)
