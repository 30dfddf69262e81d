"""Access to the raw input tables of the warehouse.

A landing folder holds one Parquet dataset per table:

* ``factor_raw`` (id, sector, raw_data, fetched_at): landed factor records.
* ``estimate_raw`` (id, activity_id, raw_data, fetched_at): landed estimate items.
* ``factor_pages``: saved search responses, one row per call.
* ``estimate_responses``: saved batch-estimate calls.
* ``country_codes`` (code, name): ISO 3166-1 alpha-2 lookup.
* ``region_keys``: a region dimension left by an earlier load.
* ``report_requests``: saved dashboard selections.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLES = ("factor_raw", "estimate_raw", "factor_pages", "estimate_responses",
          "country_codes", "region_keys", "report_requests")

FACTOR_RAW_SCHEMA = "id BIGINT, sector STRING, raw_data STRING, fetched_at TIMESTAMP"
ESTIMATE_RAW_SCHEMA = "id BIGINT, activity_id STRING, raw_data STRING, fetched_at TIMESTAMP"


@dataclass
class Landing:
    """The input tables of one landing folder, read lazily."""

    spark: SparkSession
    path: str
    overrides: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.parquet(f"{self.path.rstrip('/')}/{name}.parquet")

    def with_tables(self, **frames: DataFrame) -> "Landing":
        """A copy whose named tables are replaced by the given DataFrames."""
        merged = dict(self.overrides)
        merged.update(frames)
        return Landing(self.spark, self.path, merged)

    @property
    def factor_raw(self) -> DataFrame:
        return self.table("factor_raw")

    @property
    def estimate_raw(self) -> DataFrame:
        return self.table("estimate_raw")

    @property
    def factor_pages(self) -> DataFrame:
        return self.table("factor_pages")

    @property
    def estimate_responses(self) -> DataFrame:
        return self.table("estimate_responses")

    @property
    def country_codes(self) -> DataFrame:
        return self.table("country_codes")

    @property
    def region_keys(self) -> DataFrame:
        return self.table("region_keys")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")


def open_landing(spark: SparkSession, path: str) -> Landing:
    return Landing(spark, path)


def read_stream(spark: SparkSession, landing_dir: str, name: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table read as a file stream.

    ``<landing_dir>/<name>.parquet`` may be a folder of Parquet files (new
    files are picked up as they arrive, oldest first) or a single file."""
    path = f"{landing_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(landing_dir)
    return reader.parquet(path)
