"""Load jobs: landing -> silver -> gold, each table insert-if-absent.

Every step reads what is stored, appends only rows whose natural key is
absent, numbers new members above the stored maximum id and stamps
``created = modified = run time``.  Steps commit one table each, so a stop
at any step is repaired by running everything again: completed steps then
insert nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE, lineage_columns
from carbonlake.functions.time import utc_date
from carbonlake.operators.merge import absent_rows
from carbonlake.plans import gold, silver
from carbonlake.session import run_timestamp, written
from carbonlake.sources.landing import Landing
from carbonlake.warehouse import Warehouse

SILVER_STEPS = ("regions", "emission_factors", "estimates")
GOLD_STEPS = ("region_dim", "year_dim", "sector_dim", "emission_factors_fact")


class RunStopped(RuntimeError):
    """Raised when a run is told to stop after a given number of steps."""


class RejectedRowsError(RuntimeError):
    """Raised in strict mode when a landing row cannot become a silver row."""


@dataclass
class StepResult:
    table_name: str
    rows_inserted: int
    rows_rejected: int = 0


def _stamp(df: DataFrame, run_ts) -> DataFrame:
    ts = F.lit(run_ts or run_timestamp(df.sparkSession)).cast("timestamp")
    return df.withColumn("created", ts).withColumn("modified", ts)


def _strict(parsed: DataFrame, source_table: str) -> DataFrame:
    """Fail the job on the first refused row (inside the tasks, no collect)."""
    msg = F.concat(F.lit(f"rejected {source_table} row "), F.col("landing_id").cast("string"),
                   F.lit(": "), F.col("reason"))
    return parsed.withColumn(
        "reason", F.when(F.col("reason").isNotNull(), F.raise_error(msg)).otherwise(F.col("reason")))


def _quarantine(wh: Warehouse, parsed: DataFrame, source_table: str, run_ts) -> int:
    """Store refused rows once each; return how many rows this step refused."""
    refused = (parsed.filter(F.col("reason").isNotNull())
                     .select(F.lit(source_table).alias("source_table"),
                             F.col("landing_id").alias("id"), "reason"))
    obs = Observation(f"refused_{source_table}")
    refused = refused.observe(obs, F.count(F.lit(1)).alias("rows"))
    stored = wh.table("quarantine", "rejected_records").filter(F.col("source_table") == source_table)
    wh.append("quarantine", "rejected_records",
              _stamp(absent_rows(refused, stored, ["source_table", "id"]), run_ts))
    return int(obs.get.get("rows", 0) or 0)


# -- silver -----------------------------------------------------------------

def load_silver_regions(wh: Warehouse, landing: Landing, run_ts=None,
                        parsed: DataFrame | None = None) -> StepResult:
    """Landed region codes not yet stored, with country names.  ``parsed``
    (from ``parse_factors``) lets a run share one parse with the factor step."""
    if parsed is not None:
        incoming = silver.regions_from_parsed(parsed, landing.country_codes)
    else:
        incoming = silver.silver_regions(landing.factor_raw, landing.country_codes)
    new = absent_rows(incoming, wh.table("silver", "regions"), "region_code")
    return StepResult("regions", wh.append("silver", "regions", new))


def _load_winners(wh: Warehouse, parsed: DataFrame, columns, table: str, source_table: str,
                  run_ts, strict: bool, keep: bool = False) -> StepResult:
    if strict:
        parsed = _strict(parsed, source_table)
    if not keep:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        refused = _quarantine(wh, parsed, source_table, run_ts)
        winners = silver.winners(parsed, columns).select(*columns)
        new = absent_rows(winners, wh.table("silver", table), "id")
        if table == "estimates":
            new = new.withColumn("silver_load", F.lit(wh.max_id("silver", table, "silver_load") + 1))
        inserted = wh.append("silver", table, _stamp(new, run_ts))
    finally:
        if not keep:
            parsed.unpersist()
    return StepResult(table, inserted, refused)


def load_silver_factors(wh: Warehouse, landing: Landing, run_ts=None,
                        strict: bool = False, parsed: DataFrame | None = None) -> StepResult:
    """Typed factor winners not yet stored; refused rows to quarantine.
    ``parsed`` is an already persisted ``parse_factors`` result to reuse."""
    run_ts = run_ts or run_timestamp(wh.spark)
    keep = parsed is not None
    if parsed is None:
        parsed = silver.parse_factors(landing.factor_raw)
    return _load_winners(wh, parsed, silver.FACTOR_COLUMNS, "emission_factors", "factor_raw",
                         run_ts, strict, keep)


def load_silver_estimates(wh: Warehouse, landing: Landing, run_ts=None,
                          strict: bool = False) -> StepResult:
    """Typed estimate winners not yet stored; refused rows to quarantine."""
    run_ts = run_ts or run_timestamp(wh.spark)
    return _load_winners(wh, silver.parse_estimates(landing.estimate_raw),
                         silver.ESTIMATE_COLUMNS, "estimates", "estimate_raw", run_ts, strict)


# -- gold -------------------------------------------------------------------

def load_region_dim(wh: Warehouse, system_code: str = DEFAULT_SYSTEM_CODE, run_ts=None) -> StepResult:
    new = absent_rows(gold.region_members(wh.table("silver", "regions")),
                      wh.table("gold", "region_dim"), "region_code")
    start = wh.max_id("gold", "region_dim", "region_dim_id")
    rows = gold.number_region_members(new, system_code, start)
    return StepResult("region_dim", wh.append("gold", "region_dim", _stamp(rows, run_ts)))


def load_year_dim(wh: Warehouse, system_code: str = DEFAULT_SYSTEM_CODE, run_ts=None) -> StepResult:
    new = absent_rows(gold.year_members(wh.table("silver", "emission_factors")),
                      wh.table("gold", "year_dim"), "year")
    start = wh.max_id("gold", "year_dim", "year_dim_id")
    rows = gold.number_year_members(new, system_code, start)
    return StepResult("year_dim", wh.append("gold", "year_dim", _stamp(rows, run_ts)))


def load_sector_dim(wh: Warehouse, system_code: str = DEFAULT_SYSTEM_CODE, run_ts=None) -> StepResult:
    new = absent_rows(gold.sector_members(wh.table("silver", "emission_factors")),
                      wh.table("gold", "sector_dim"), "sector_name", null_equal=True)
    start = wh.max_id("gold", "sector_dim", "sector_dim_id")
    rows = gold.number_sector_members(new, system_code, start)
    return StepResult("sector_dim", wh.append("gold", "sector_dim", _stamp(rows, run_ts)))


def load_emissions_fact(wh: Warehouse, system_code: str = DEFAULT_SYSTEM_CODE,
                        run_ts=None) -> StepResult:
    """Facts for the silver estimates that have none yet, joined to the dimensions
    as stored. Estimates that lack a factor or a member keep waiting."""
    silver_load = wh.max_id("silver", "estimates", "silver_load")
    fact = wh.table("gold", "emission_factors_fact")
    start = wh.max_id("gold", "emission_factors_fact", "emission_factors_fact_id")
    key = lineage_columns(system_code, "id")[0]
    may_lack = wh.waiting.candidates(wh.table("silver", "estimates"), system_code).withColumn(
        "_key", key)
    # The facts that are there are looked up by the candidates' keys: a small load
    # is sent to the stored keys, and not they to it.
    there = fact.select(F.col("source_system_key").alias("_key")).join(
        may_lack.select("_key"), "_key", "left_semi")
    lack = written(may_lack.join(there, "_key", "left_anti"), "estimates-to-load")
    new = gold.fact_rows(lack, wh.table("silver", "emission_factors"),
                         wh.table("gold", "region_dim"), wh.table("gold", "sector_dim"),
                         wh.table("gold", "year_dim"), system_code)
    # Cluster rows by year before the partitioned write, so each task writes
    # one or two year folders; a year holding many rows still spreads over
    # several tasks because the key continues the range.
    clustered = new.repartitionByRange("year_dim_id", "source_system_key")
    # Ids follow the last shuffle: a task that runs again gives the same ones.
    numbered = gold.number_facts(clustered, start)
    inserted = wh.append("gold", "emission_factors_fact", _stamp(numbered, run_ts))
    loaded = wh.table("gold", "emission_factors_fact").filter(
        F.col("emission_factors_fact_id") > start).select(F.col("source_system_key").alias("_key"))
    wh.waiting.keep(lack.join(loaded, "_key", "left_anti"), system_code, silver_load)
    return StepResult("emission_factors_fact", inserted)


# -- runs -------------------------------------------------------------------

def silver_steps(wh: Warehouse, landing: Landing, run_ts, strict: bool = False,
                 parsed: DataFrame | None = None):
    yield lambda: load_silver_regions(wh, landing, run_ts, parsed)
    yield lambda: load_silver_factors(wh, landing, run_ts, strict, parsed)
    yield lambda: load_silver_estimates(wh, landing, run_ts, strict)


def gold_steps(wh: Warehouse, system_code: str, run_ts):
    yield lambda: load_region_dim(wh, system_code, run_ts)
    yield lambda: load_year_dim(wh, system_code, run_ts)
    yield lambda: load_sector_dim(wh, system_code, run_ts)
    yield lambda: load_emissions_fact(wh, system_code, run_ts)


def _run(steps, stop_after: int | None) -> list[StepResult]:
    out = []
    for i, step in enumerate(steps, start=1):
        out.append(step())
        if stop_after is not None and i >= stop_after:
            raise RunStopped(f"stopped after step {i}")
    return out


def run_silver(wh: Warehouse, landing: Landing, run_ts=None, strict: bool = False,
               stop_after: int | None = None) -> list[StepResult]:
    """Regions, factors, then estimates, each committed on its own.  The
    factor landing table is parsed once for the first two steps."""
    run_ts = run_ts or run_timestamp(wh.spark)
    parsed = silver.parse_factors(landing.factor_raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _run(silver_steps(wh, landing, run_ts, strict, parsed), stop_after)
    finally:
        parsed.unpersist()


def run_gold(wh: Warehouse, system_code: str = DEFAULT_SYSTEM_CODE, run_ts=None,
             stop_after: int | None = None) -> list[StepResult]:
    """Region, year and sector dimensions, then the fact; adds the new facts to
    the stored summary and publishes the view."""
    run_ts = run_ts or run_timestamp(wh.spark)
    out = _run(gold_steps(wh, system_code, run_ts), stop_after)
    if out[-1].rows_inserted:
        wh.summarise_new_facts()
    wh.create_view()
    return out


def silver_report(wh: Warehouse, results: list[StepResult]) -> DataFrame:
    return wh.spark.createDataFrame([(r.table_name, r.rows_inserted, r.rows_rejected) for r in results],
                                    "table_name STRING, rows_inserted BIGINT, rows_rejected BIGINT")


def gold_report(wh: Warehouse, results: list[StepResult]) -> DataFrame:
    return wh.spark.createDataFrame([(r.table_name, r.rows_inserted) for r in results],
                                    "table_name STRING, rows_inserted BIGINT")


def stored_star(wh: Warehouse) -> DataFrame:
    """star_join over the stored gold tables."""
    return gold.star_join(wh.table("gold", "emission_factors_fact"), wh.table("gold", "region_dim"),
                          wh.table("gold", "sector_dim"), wh.table("gold", "year_dim"))


def replay_by_day(wh: Warehouse, landing: Landing) -> list[StepResult]:
    """Load silver factors one UTC landing day at a time, in day order, each
    day insert-if-absent.  The list of days is one small value per day."""
    fr = landing.factor_raw
    day = utc_date("fetched_at")
    days = [r[0] for r in fr.select(day.alias("d")).distinct().orderBy("d").collect()]
    out = []
    for d in days:
        part = landing.with_tables(factor_raw=fr.filter(day == F.lit(d)))
        out.append(load_silver_factors(wh, part))
    return out
