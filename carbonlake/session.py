"""Session helpers: recommended settings and shared working folders."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "carbonlake",
                  shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A SparkSession with the recommended settings (UI off)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: the one
    that ``spark.checkpoint.dir`` names, else one beside the session's
    warehouse tables. It also becomes the checkpoint directory."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    beside = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote sessions expose no SparkContext; the settings are enough.
        return (named or beside).rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(named or beside)
    return (sc.getCheckpointDir() or named or beside).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder; the
    result reads those files and has no lineage to recompute."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder, and read back: later
    steps read only what they need, and no lost executor makes it run again."""
    path = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder (not created here)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_timestamp(spark: SparkSession) -> datetime.datetime:
    """One timestamp (UTC, microseconds) for a whole run, taken on the
    driver so that every step of the run stamps the same value."""
    return datetime.datetime.now(datetime.timezone.utc)
