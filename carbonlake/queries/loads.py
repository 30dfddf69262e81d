"""Load jobs run against a fresh warehouse under the session's shared folder.

Each function takes (spark, landing_dir), loads the tables it is about with
the insert-if-absent jobs of ``carbonlake.jobs`` and returns what the load
stored (or a per-table report of rows added).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake import jobs
from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE
from carbonlake.plans import gold, silver
from carbonlake.session import new_workspace, run_timestamp
from carbonlake.sources.landing import Landing
from carbonlake.warehouse import LAYERS, Warehouse


def workspace(spark: SparkSession, name: str) -> Warehouse:
    """A new, empty warehouse under the shared folder, with unique database names."""
    prefix = f"cl_{uuid.uuid4().hex[:10]}_"
    return Warehouse(spark, new_workspace(spark, name), prefix).create_layers()


def _later(spark, after):
    ts = run_timestamp(spark)
    return ts if ts > after else after + _dt.timedelta(microseconds=1)


def _upto(landing: Landing, cutoff_id: int) -> Landing:
    return landing.with_tables(
        factor_raw=landing.factor_raw.filter(F.col("id") <= cutoff_id),
        estimate_raw=landing.estimate_raw.filter(F.col("id") <= cutoff_id))


def _default_cutoff(landing: Landing) -> int:
    """Midpoint of the factor landing ids: a scalar, not data."""
    v = landing.factor_raw.agg(F.max("id")).first()[0]
    return int(v or 0) // 2


# -- single-table loads ------------------------------------------------------

def silver_factors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver factors loaded insert-if-absent from the factor landing table;
    refused rows go to quarantine."""
    wh = workspace(spark, "silver-factors")
    jobs.load_silver_factors(wh, Landing(spark, landing_dir))
    return wh.table("silver", "emission_factors").select(*silver.FACTOR_COLUMNS)


def silver_estimates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver estimates loaded insert-if-absent; refused rows to quarantine."""
    wh = workspace(spark, "silver-estimates")
    jobs.load_silver_estimates(wh, Landing(spark, landing_dir))
    return wh.table("silver", "estimates").select(*silver.ESTIMATE_COLUMNS)


def silver_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed region codes with country names, loaded insert-if-absent."""
    wh = workspace(spark, "silver-regions")
    jobs.load_silver_regions(wh, Landing(spark, landing_dir))
    return wh.table("silver", "regions").select("region_code", "country_name")


def rejected_records(spark: SparkSession, landing_dir: str, strict: bool = False) -> DataFrame:
    """The quarantine table after loading both silver tables.  With
    ``strict`` the first refused row fails the job instead."""
    wh = workspace(spark, "rejected")
    landing = Landing(spark, landing_dir)
    jobs.load_silver_factors(wh, landing, strict=strict)
    jobs.load_silver_estimates(wh, landing, strict=strict)
    return wh.table("quarantine", "rejected_records").select("source_table", "id", "reason")


def region_dim(spark: SparkSession, landing_dir: str,
               system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Region dimension loaded from empty silver regions."""
    wh = workspace(spark, "region-dim")
    jobs.load_silver_regions(wh, Landing(spark, landing_dir))
    jobs.load_region_dim(wh, system_code)
    return wh.table("gold", "region_dim").select(*gold.REGION_DIM_COLUMNS)


def sector_dim(spark: SparkSession, landing_dir: str,
               system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Sector dimension loaded from silver factors (one NULL member at most)."""
    wh = workspace(spark, "sector-dim")
    jobs.load_silver_factors(wh, Landing(spark, landing_dir))
    jobs.load_sector_dim(wh, system_code)
    return wh.table("gold", "sector_dim").select(*gold.SECTOR_DIM_COLUMNS)


def year_dim(spark: SparkSession, landing_dir: str,
             system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Year dimension loaded from silver factors."""
    wh = workspace(spark, "year-dim")
    jobs.load_silver_factors(wh, Landing(spark, landing_dir))
    jobs.load_year_dim(wh, system_code)
    return wh.table("gold", "year_dim").select(*gold.YEAR_DIM_COLUMNS)


def emissions_fact(spark: SparkSession, landing_dir: str,
                   system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """The emissions fact after silver and gold loads from empty; the fact is
    built from the dimensions as they were just written."""
    wh = workspace(spark, "emissions-fact")
    jobs.run_silver(wh, Landing(spark, landing_dir))
    jobs.run_gold(wh, system_code)
    return wh.table("gold", "emission_factors_fact").select(*gold.FACT_COLUMNS)


# -- runs -------------------------------------------------------------------

def silver_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Regions, factors and estimates loaded into an empty silver layer, with
    rows inserted and refused per table."""
    wh = workspace(spark, "silver-run")
    return jobs.silver_report(wh, jobs.run_silver(wh, Landing(spark, landing_dir)))


def gold_run(spark: SparkSession, landing_dir: str,
             system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Silver loaded first, then region, year and sector dimensions and the
    fact; rows inserted per gold table."""
    wh = workspace(spark, "gold-run")
    jobs.run_silver(wh, Landing(spark, landing_dir))
    return jobs.gold_report(wh, jobs.run_gold(wh, system_code))


def create_layers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create the three layers, their tables and the view; list what exists."""
    wh = workspace(spark, "layers")
    wh.create_layers()
    rows = []
    for layer in LAYERS:
        for t in spark.catalog.listTables(wh.db(layer)):
            rows.append((layer, t.name, t.tableType))
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, table_type STRING")


def _loaded(spark, landing_dir, name, system_code=DEFAULT_SYSTEM_CODE):
    wh = workspace(spark, name)
    landing = Landing(spark, landing_dir)
    wh.append("landing", "factor_raw", landing.factor_raw)
    wh.append("landing", "estimate_raw", landing.estimate_raw)
    stored = landing.with_tables(factor_raw=wh.table("landing", "factor_raw"),
                                 estimate_raw=wh.table("landing", "estimate_raw"))
    jobs.run_silver(wh, stored)
    jobs.run_gold(wh, system_code)
    return wh, stored


def truncate_layer(spark: SparkSession, landing_dir: str, layer: str = "silver") -> DataFrame:
    """Row counts of every table after emptying one layer of a loaded warehouse."""
    wh, _ = _loaded(spark, landing_dir, "truncate")
    wh.truncate(layer)
    return wh.counts()


def reset_layer(spark: SparkSession, landing_dir: str, layer: str = "gold") -> DataFrame:
    """Row counts after dropping and recreating one layer, with whether the
    reporting view can still be read."""
    wh, _ = _loaded(spark, landing_dir, "reset")
    wh.reset(layer)
    ok = wh.view_readable()
    return wh.counts().withColumn("view_ok", F.lit(ok))


def restart_after_stop(spark: SparkSession, landing_dir: str, k: int = 4,
                       system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Stop the silver+gold load after its k-th committed step (1-7), rerun
    both in full, and return star_join of the final gold tables."""
    wh = workspace(spark, "restart")
    landing = Landing(spark, landing_dir)
    try:
        if k <= len(jobs.SILVER_STEPS):
            jobs.run_silver(wh, landing, stop_after=k)
        else:
            jobs.run_silver(wh, landing)
            jobs.run_gold(wh, system_code, stop_after=k - len(jobs.SILVER_STEPS))
    except jobs.RunStopped:
        pass
    jobs.run_silver(wh, landing)
    jobs.run_gold(wh, system_code)
    return jobs.stored_star(wh)


# -- incremental loads ---------------------------------------------------------

def insert_if_absent(spark: SparkSession, landing_dir: str, cutoff_id: int | None = None) -> DataFrame:
    """Silver factors after loading landing ids <= cutoff, then the later
    rows; ``loaded`` tells which load stored each row."""
    wh = workspace(spark, "insert-if-absent")
    landing = Landing(spark, landing_dir)
    cutoff = _default_cutoff(landing) if cutoff_id is None else cutoff_id
    t1 = run_timestamp(spark)
    jobs.load_silver_factors(wh, _upto(landing, cutoff), t1)
    later = landing.with_tables(factor_raw=landing.factor_raw.filter(F.col("id") > cutoff))
    jobs.load_silver_factors(wh, later, _later(spark, t1))
    return wh.table("silver", "emission_factors").select(
        *silver.FACTOR_COLUMNS,
        F.when(F.col("created") == F.lit(t1), "existing").otherwise("batch").alias("loaded"))


def silver_estimates_incremental(spark: SparkSession, landing_dir: str,
                                 cutoff_id: int | None = None) -> DataFrame:
    """Silver estimates after loading landing ids <= cutoff, then the rest."""
    wh = workspace(spark, "estimates-incremental")
    landing = Landing(spark, landing_dir)
    if cutoff_id is None:
        v = landing.estimate_raw.agg(F.max("id")).first()[0]
        cutoff_id = int(v or 0) // 2
    t1 = run_timestamp(spark)
    jobs.load_silver_estimates(wh, _upto(landing, cutoff_id), t1)
    later = landing.with_tables(estimate_raw=landing.estimate_raw.filter(F.col("id") > cutoff_id))
    jobs.load_silver_estimates(wh, later, _later(spark, t1))
    return wh.table("silver", "estimates").select(
        *silver.ESTIMATE_COLUMNS,
        F.when(F.col("created") == F.lit(t1), "existing").otherwise("batch").alias("loaded"))


def fact_incremental_load(spark: SparkSession, landing_dir: str, cutoff_id: int | None = None,
                          system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Star rows after a load of landing ids <= cutoff and a second load of
    all rows; ``batch`` tells which load added each fact."""
    wh = workspace(spark, "fact-incremental")
    landing = Landing(spark, landing_dir)
    cutoff = _default_cutoff(landing) if cutoff_id is None else cutoff_id
    t1 = run_timestamp(spark)
    jobs.run_silver(wh, _upto(landing, cutoff), t1)
    jobs.run_gold(wh, system_code, t1)
    t2 = _later(spark, t1)
    jobs.run_silver(wh, landing, t2)
    jobs.run_gold(wh, system_code, t2)
    fact = wh.table("gold", "emission_factors_fact")
    star = gold.star_join(fact, wh.table("gold", "region_dim"), wh.table("gold", "sector_dim"),
                          wh.table("gold", "year_dim"))
    batch = fact.select("source_system_key",
                        F.when(F.col("created") == F.lit(t1), "existing").otherwise("new").alias("batch"))
    return star.join(batch, "source_system_key")


def region_dim_incremental(spark: SparkSession, landing_dir: str,
                           system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """The stored region dimension extended with newly seen codes; stored
    rows keep their ids, names and timestamps."""
    wh = workspace(spark, "region-incremental")
    landing = Landing(spark, landing_dir)
    wh.append("gold", "region_dim", landing.region_keys)
    jobs.load_silver_regions(wh, landing)
    t = run_timestamp(spark)
    jobs.load_region_dim(wh, system_code, t)
    return wh.table("gold", "region_dim").select(
        *gold.REGION_DIM_COLUMNS, (F.col("created") == F.lit(t)).alias("is_new"))
