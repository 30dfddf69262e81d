"""Streaming loads built on the batch load jobs.

Each micro-batch runs the same insert-if-absent steps as a batch load, so a
micro-batch that is replayed after a failure (Structured Streaming replays
the last uncommitted batch from its checkpoint) inserts nothing twice.
Progress lives in each query's checkpoint folder; restarting a query with
the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbonlake import jobs
from carbonlake.functions import json as jf
from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE
from carbonlake.operators.ordered import max_before
from carbonlake.plans import gold, reports
from carbonlake.session import run_timestamp
from carbonlake.sources import pages as pg
from carbonlake.sources.landing import Landing
from carbonlake.warehouse import Warehouse

PAGES_SCHEMA = ("run_id BIGINT, sector STRING, page INT, fetched_at TIMESTAMP, status INT, "
                "body STRING")


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    jf.accept_repeated_keys(df.sparkSession)
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def ensure_folder(spark: SparkSession, path: str, schema: str, partition_by=()) -> None:
    """Create an empty Parquet table at ``path`` if nothing is there yet, so
    later reads never fail on a missing folder."""
    spark.createDataFrame([], schema).write.partitionBy(*partition_by).mode("append").parquet(path)


def latest_per_key(log: DataFrame, keys: list[str], version_col: str = "batch_id") -> DataFrame:
    """Latest row per key of an append-only update log (NULL keys are keys)."""
    others = [c for c in log.columns if c not in keys and c != version_col]
    latest = log.groupBy(*keys).agg(F.max(F.struct(version_col, *others)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in others])


# -- silver ------------------------------------------------------------------

def silver_factors_stream(wh: Warehouse, landing: Landing, factor_stream: DataFrame,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Insert-if-absent silver factor load per micro-batch (with quarantine)."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        jobs.load_silver_factors(wh, landing.with_tables(factor_raw=df))
    return _start(factor_stream, batch, checkpoint, available_now)


def silver_estimates_stream(wh: Warehouse, landing: Landing, estimate_stream: DataFrame,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Insert-if-absent silver estimate load per micro-batch (with quarantine)."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        jobs.load_silver_estimates(wh, landing.with_tables(estimate_raw=df))
    return _start(estimate_stream, batch, checkpoint, available_now)


# -- star schema ---------------------------------------------------------------

STAR_LOG_SCHEMA = ("source_system_key STRING, country_name STRING, region_code STRING, "
                   "sector_name STRING, year INT, emission_factor_name STRING, co2e_unit STRING, "
                   "activity_unit STRING, co2e DECIMAL(36,18), activity_value DECIMAL(36,18), "
                   "batch_id BIGINT")


def star_log_path(wh: Warehouse) -> str:
    return f"{wh.root.rstrip('/')}/streams/star_log"


def emissions_stream(wh: Warehouse, landing: Landing, factor_stream: DataFrame,
                     estimate_stream: DataFrame, checkpoint: str,
                     system_code: str = DEFAULT_SYSTEM_CODE,
                     available_now: bool = True) -> StreamingQuery:
    """Keep silver and gold current while both landing tables stream in.

    Each micro-batch loads its landing rows into silver (insert-if-absent),
    then runs the gold steps: dimensions first, then facts for new and waiting
    estimates, so an estimate that arrived before its
    factor (or a dimension member) is loaded as soon as they exist.  Star
    rows of newly loaded facts are appended to a log that the summary
    stream reads."""
    f = factor_stream.select("id", "sector", F.lit(None).cast("string").alias("activity_id"),
                             "raw_data", "fetched_at", F.lit("factor").alias("_src"))
    e = estimate_stream.select("id", F.lit(None).cast("string").alias("sector"), "activity_id",
                               "raw_data", "fetched_at", F.lit("estimate").alias("_src"))
    return _start(f.unionByName(e), emissions_batch(wh, landing, system_code), checkpoint,
                  available_now)


def emissions_batch(wh: Warehouse, landing: Landing, system_code: str = DEFAULT_SYSTEM_CODE):
    """The micro-batch function of ``emissions_stream``: rows tagged ``_src``
    'factor' or 'estimate' in, silver and gold loaded, new star rows logged.
    Running it twice on the same rows changes nothing the second time."""
    ensure_folder(wh.spark, star_log_path(wh), STAR_LOG_SCHEMA)

    def batch(df: DataFrame, epoch_id: int) -> None:
        # Silver keeps the typed fields of each table at hand. The payloads are
        # read from the source once for each table: held in memory, they would
        # take many times the size of their files.
        fr = df.filter(F.col("_src") == "factor").select("id", "sector", "raw_data", "fetched_at")
        er = df.filter(F.col("_src") == "estimate").select("id", "activity_id", "raw_data",
                                                           "fetched_at")
        ts = run_timestamp(wh.spark)
        part = landing.with_tables(factor_raw=fr, estimate_raw=er)
        jobs.run_silver(wh, part, ts)
        jobs.run_gold(wh, system_code, ts)
        # Log star rows of every fact not logged yet: later facts have larger
        # ids. So a micro-batch replayed after its fact load committed still
        # logs those facts.
        log = wh.spark.read.schema(f"{STAR_LOG_SCHEMA}, up_to BIGINT").parquet(star_log_path(wh))
        logged = log.agg(F.max("up_to")).first()[0] or 0
        newest = wh.max_id("gold", "emission_factors_fact", "emission_factors_fact_id")
        new_facts = wh.table("gold", "emission_factors_fact").filter(
            (F.col("emission_factors_fact_id") > logged)
            & (F.col("emission_factors_fact_id") <= newest))
        star = gold.star_join(new_facts, wh.table("gold", "region_dim"),
                              wh.table("gold", "sector_dim"), wh.table("gold", "year_dim"))
        (star.withColumns({"batch_id": F.lit(epoch_id), "up_to": F.lit(newest)})
         .write.mode("append").parquet(star_log_path(wh)))

    return batch




def summary_stream(wh: Warehouse, checkpoint: str, sink_path: str,
                   available_now: bool = True) -> StreamingQuery:
    """Running CO2e statistics per summary group over the star log.

    The aggregation state (sums, counts, minimum, maximum per group) is kept
    in the checkpoint; each micro-batch appends the groups it changed to
    ``sink_path``, and the current view is the latest row per group."""
    ensure_folder(wh.spark, star_log_path(wh), STAR_LOG_SCHEMA)
    stream = wh.spark.readStream.schema(STAR_LOG_SCHEMA).parquet(star_log_path(wh))
    agg = reports.co2e_summary(stream)
    ensure_folder(wh.spark, sink_path, SUMMARY_SINK_SCHEMA)

    def batch(df: DataFrame, epoch_id: int) -> None:
        df.withColumn("batch_id", F.lit(epoch_id)).write.mode("append").parquet(sink_path)

    w = (agg.writeStream.outputMode("update").foreachBatch(batch)
            .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


SUMMARY_SINK_SCHEMA = ("country_name STRING, sector_name STRING, year INT, "
                       "emission_factor_name STRING, co2e_unit STRING, activity_unit STRING, "
                       "avg_co2e DOUBLE, min_co2e DECIMAL(36,18), max_co2e DECIMAL(36,18), "
                       "avg_factor DOUBLE, record_count BIGINT, batch_id BIGINT")


def current_summary(spark: SparkSession, sink_path: str) -> DataFrame:
    log = spark.read.schema(SUMMARY_SINK_SCHEMA).parquet(sink_path)
    return latest_per_key(log, reports.SUMMARY_KEYS).select(*reports.SUMMARY_COLUMNS)


# -- landing -------------------------------------------------------------------

RUNS_SCHEMA = "run_id BIGINT, start_id BIGINT"


class LatePageError(RuntimeError):
    """A new page arrived for a run that has been landed."""


def bronze_factor_stream(wh: Warehouse, pages_stream: DataFrame, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Land saved search pages run by run, in ascending run order.

    Pages accumulate in a staging table.  A run stays open until a page of a
    later run arrives, because a whole sector may still be on its way; call
    ``land_runs(wh, complete_input=True)`` once no more pages will come.  A
    new page for a landed run fails the stream."""
    return _start(pages_stream, pages_batch(wh), checkpoint, available_now)


def _landing_paths(wh: Warehouse) -> tuple[str, str]:
    staged, runs = (f"{wh.root.rstrip('/')}/streams/{t}" for t in ("factor_pages", "landed_runs"))
    ensure_folder(wh.spark, runs, RUNS_SCHEMA)
    ensure_folder(wh.spark, staged, PAGES_SCHEMA, ["run_id"])
    return staged, runs


def _staged(spark: SparkSession, path: str) -> DataFrame:
    """The staged pages. They are partitioned by run, so a filter on runs reads
    only their files."""
    return spark.read.schema(PAGES_SCHEMA).parquet(path)


def pages_batch(wh: Warehouse):
    """The micro-batch function of ``bronze_factor_stream``.  Replaying a
    micro-batch lands no run twice."""
    staged_path, runs_path = _landing_paths(wh)
    spark = wh.spark

    def batch(df: DataFrame, epoch_id: int) -> None:
        landed = spark.read.schema(RUNS_SCHEMA).parquet(runs_path).select("run_id").distinct()
        again = [r[0] for r in df.select("run_id").distinct().join(landed, "run_id").collect()]
        if again:
            known = _staged(spark, staged_path).filter(F.col("run_id").isin(again))
            late = (df.filter(F.col("run_id").isin(again)).select(df.columns)
                    .subtract(known.select(df.columns)).head(1))
            if late:
                raise LatePageError(f"run {late[0]['run_id']} has been landed; new page for sector "
                                    f"{late[0]['sector']}: {late[0]['page']}")
        df.filter(~F.col("run_id").isin(again)).write.partitionBy("run_id").mode("append") \
            .parquet(staged_path)
        land_runs(wh)

    return batch


def land_runs(wh: Warehouse, complete_input: bool = False) -> None:
    """Land staged runs in ascending order, up to the first that misses a page.

    The newest run is left open unless ``complete_input`` says that no more
    pages will come.  Then a run that still misses a page is passed over: it adds
    no rows, and later runs are landed all the same.  A run is recorded, with the
    id it starts from, before its rows are appended: if the append never commits,
    the run is landed again before any later one.  Only pages of runs that are
    not landed yet are read."""
    staged_path, runs_path = _landing_paths(wh)
    spark = wh.spark
    recorded = spark.read.schema(RUNS_SCHEMA).parquet(runs_path)
    staged = _staged(spark, staged_path)

    def land(run_id: int, start: int) -> None:
        wh.append("landing", "factor_raw", pg.factor_landing_rows(staged, run_id, start))

    last = recorded.orderBy(F.col("start_id").desc(), F.col("run_id").desc()).head(1)
    if last and wh.max_id("landing", "factor_raw", "id") == last[0]["start_id"]:
        land(last[0]["run_id"], last[0]["start_id"])

    runs = staged.select("run_id").distinct()
    newest = runs.agg(F.max("run_id")).first()[0]
    waiting = [r[0] for r in runs.join(recorded, "run_id", "left_anti").collect()
               if complete_input or r[0] < newest]
    plan = (pg.scan_plan(staged.filter(F.col("run_id").isin(waiting))).groupBy("run_id")
            .agg(F.count_if(F.col("stop_page").isNull()).alias("missing")))
    for run in plan.orderBy("run_id").collect() if waiting else []:
        if run["missing"]:
            if complete_input:
                continue
            break
        start = wh.max_id("landing", "factor_raw", "id")
        spark.createDataFrame([(run["run_id"], start)], RUNS_SCHEMA).write.mode("append") \
            .parquet(runs_path)
        land(run["run_id"], start)


def hourly_fetch_counts_stream(factor_stream: DataFrame, checkpoint: str, sink_path: str,
                               lateness: str = "30 days",
                               available_now: bool = True) -> StreamingQuery:
    """Rows and invalid rows per UTC hour and landed sector.  Windows accept
    rows up to ``lateness`` behind the newest landing time seen; updated
    windows are appended to ``sink_path`` each micro-batch."""
    parsed = jf.read_fields(factor_stream, ["sector", "fetched_at"], "id: STRING",
                            lambda v: {"_invalid": v.isNull()})
    agg = (parsed.withWatermark("fetched_at", lateness)
                 .groupBy(F.window("fetched_at", "1 hour"), "sector")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_invalid").alias("invalid_rows"))
                 .select(F.col("window.start").alias("window_start"), "sector", "rows", "invalid_rows"))

    ensure_folder(factor_stream.sparkSession, sink_path, HOURLY_SINK_SCHEMA)

    def batch(df: DataFrame, epoch_id: int) -> None:
        df.withColumn("batch_id", F.lit(epoch_id)).write.mode("append").parquet(sink_path)

    w = (agg.writeStream.outputMode("update").foreachBatch(batch)
            .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


HOURLY_SINK_SCHEMA = "window_start TIMESTAMP, sector STRING, rows BIGINT, invalid_rows BIGINT, batch_id BIGINT"


def current_hourly_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    return latest_per_key(spark.read.schema(HOURLY_SINK_SCHEMA).parquet(sink_path), ["window_start", "sector"]).select(
        "window_start", "sector", "rows", "invalid_rows")


LATE_SCHEMA = "source_table STRING, id BIGINT, fetched_at TIMESTAMP, lag_seconds BIGINT"


def late_rows_stream(spark: SparkSession, factor_stream: DataFrame, estimate_stream: DataFrame,
                     checkpoint: str, sink_path: str, state_path: str,
                     lag: str = "24 hours", available_now: bool = True) -> StreamingQuery:
    """Flag rows landing more than ``lag`` behind the newest landing time of
    earlier rows of the same table, in landing id order.

    The newest landing time per table so far is kept as one row per
    (epoch, table) in ``state_path``; a micro-batch reads the state of
    earlier epochs only, so replaying it gives the same rows, and rows
    already written for that epoch are not written again."""
    rows = (factor_stream.select(F.lit("factor_raw").alias("source_table"), "id", "fetched_at")
            .unionByName(estimate_stream.select(F.lit("estimate_raw").alias("source_table"),
                                                "id", "fetched_at")))

    state_schema = "epoch BIGINT, source_table STRING, max_fetched TIMESTAMP"
    ensure_folder(spark, state_path, state_schema)
    ensure_folder(spark, sink_path, LATE_SCHEMA)

    def read_or_empty(path, schema):
        return spark.read.schema(schema).parquet(path)

    def batch(df: DataFrame, epoch_id: int) -> None:
        state = (read_or_empty(state_path, state_schema).filter(F.col("epoch") < epoch_id)
                 .groupBy("source_table").agg(F.max("max_fetched").alias("_carried")))
        b = df.join(F.broadcast(state), "source_table", "left")
        flagged = max_before(b, "id", "fetched_at", "_prev", partition_by=["source_table"],
                             initial=F.col("_carried"))
        late = flagged.filter(F.col("fetched_at") < F.col("_prev") - F.expr(f"INTERVAL {lag}"))
        out = late.select("source_table", "id", "fetched_at",
                          F.floor(F.col("_prev").cast("double") - F.col("fetched_at").cast("double"))
                          .cast("bigint").alias("lag_seconds"))
        written = read_or_empty(sink_path, LATE_SCHEMA)
        out.join(written.select("source_table", "id"), ["source_table", "id"], "left_anti") \
            .write.mode("append").parquet(sink_path)
        new_state = df.groupBy("source_table").agg(F.max("fetched_at").alias("max_fetched"))
        new_state.select(F.lit(epoch_id).cast("bigint").alias("epoch"), "source_table",
                         "max_fetched").write.mode("append").parquet(state_path)

    return _start(rows, batch, checkpoint, available_now)
