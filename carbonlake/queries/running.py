"""Checks and reports that are kept up to date by each load instead of being
computed from everything that was ever stored.

* Landed keys are counted once: every landing row is parsed when it is new, and
  later checks merge the counts.
* An estimate without a parent can't have reached the fact. So orphans are looked
  for among the waiting estimates only.
* The reporting view merges stored sums with new facts (``carbonlake.warehouse``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake import jobs
from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE
from carbonlake.plans import reports
from carbonlake.queries.audits import landed_keys, orphans
from carbonlake.queries.loads import workspace
from carbonlake.sources.landing import Landing
from carbonlake.warehouse import Warehouse


def count_new_keys(wh: Warehouse, landing: Landing) -> None:
    """Count the record keys of landing rows that no earlier call has counted.

    Landing ids grow, so new rows are those above the largest counted id of their
    table. Both tables' counts are stored by one write: a stopped call has counted
    nothing and is run again."""
    counted = {r["source_table"]: r["newest"] for r in wh.table("running", "key_counts").groupBy(
        "source_table").agg(F.max("newest_id").alias("newest")).collect()}
    new = landing.with_tables(**{t: landing.table(t).where(F.col("id") > counted[t]) for t in counted})
    wh.append_frame("running", "key_counts", landed_keys(new).groupBy("source_table", "key_value").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("landing_id").alias("first_id"),
        F.max("landing_id").alias("newest_id")))


def repeated_keys(wh: Warehouse) -> DataFrame:
    """Record keys that were landed more than once, among all counted rows."""
    return (wh.table("running", "key_counts").groupBy("source_table", "key_value")
            .agg(F.sum("occurrences").alias("occurrences"), F.min("first_id").alias("first_id"))
            .where("occurrences > 1"))


def waiting_orphans(wh: Warehouse, system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Estimate ids, regions and years without a parent in silver, as of now.

    Reads estimates that wait for the fact or are new since its last load. Dimension
    members have to come from silver: one that was stored by other means lets
    estimates reach the fact that silver has no parent for."""
    waiting = wh.waiting.candidates(wh.table("silver", "estimates"), system_code)
    return orphans(waiting, wh.table("silver", "emission_factors"), wh.table("silver", "regions"))


def _loads(spark: SparkSession, landing_dir: str, name: str, cutoffs: list[float]):
    """A new warehouse after each of several loads; ``cutoffs`` are the shares of
    the landing ids that have arrived by then."""
    wh, landing = workspace(spark, name), Landing(spark, landing_dir)
    tables = ("factor_raw", "estimate_raw")
    newest = {t: landing.table(t).agg(F.max("id")).first()[0] or 0 for t in tables}
    for share in cutoffs:
        yield wh, landing.with_tables(**{
            t: landing.table(t).where(F.col("id") <= int(share * newest[t])) for t in tables})


def running_key_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Record keys landed more than once, counted over three landings."""
    for wh, landing in _loads(spark, landing_dir, "running-keys", [0.5, 0.9, 1]):
        count_new_keys(wh, landing)
    return repeated_keys(wh)


def running_orphan_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate values without a parent, after two loads of the star schema."""
    for wh, landing in _loads(spark, landing_dir, "running-orphans", [0.5, 1]):
        jobs.run_silver(wh, landing)
        jobs.run_gold(wh)
    return waiting_orphans(wh)


def running_co2e_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The reporting view after two loads, merged from what each of them added."""
    for wh, landing in _loads(spark, landing_dir, "running-summary", [0.5, 1]):
        jobs.run_silver(wh, landing)
        jobs.run_gold(wh)
    return wh.view().select(*reports.SUMMARY_COLUMNS)
