"""The warehouse: landing, silver and gold databases of Parquet tables.

Each layer is a catalog database whose tables are Parquet folders under one
root path, so a warehouse outlives the session that wrote it: opening the
same root again re-registers the same tables.  Loads only append; the
insert-if-absent rule (``carbonlake.operators.merge``) makes every load
idempotent, so recovery from a failed or stopped run is a rerun.  Failed
write jobs leave no partial files behind (Spark commits a job's files only
when every task has succeeded).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carbonlake.plans import gold, reports, silver
from carbonlake.sources.landing import ESTIMATE_RAW_SCHEMA, FACTOR_RAW_SCHEMA
from carbonlake.waiting import WaitingEstimates

AUDIT = "created TIMESTAMP, modified TIMESTAMP"

LAYERS: dict[str, dict[str, str]] = {
    "landing": {
        "factor_raw": FACTOR_RAW_SCHEMA,
        "estimate_raw": ESTIMATE_RAW_SCHEMA,
    },
    "silver": {
        "regions": silver.REGION_SCHEMA,
        "emission_factors": f"{silver.FACTOR_SCHEMA}, {AUDIT}",
        "estimates": f"{silver.ESTIMATE_SCHEMA}, {AUDIT}, silver_load BIGINT",
    },
    "gold": {
        "region_dim": f"{gold.REGION_DIM_SCHEMA}, {AUDIT}",
        "sector_dim": f"{gold.SECTOR_DIM_SCHEMA}, {AUDIT}",
        "year_dim": f"{gold.YEAR_DIM_SCHEMA}, {AUDIT}",
        "emission_factors_fact": f"{gold.FACT_SCHEMA}, {AUDIT}",
    },
}
QUARANTINE = ("quarantine", "rejected_records", f"{silver.REJECT_SCHEMA}, {AUDIT}")

# What earlier loads have already added up, in a database beside the layers. Each row
# says up to which id its load has read; later rows are added to it when it is read.
RUNNING = {
    "summary_parts": ", ".join([*(f"{k} {t}" for k, t in reports.PART_KEYS.items()),
                                *(f"{m} {t}" for m, (t, _) in reports.PART_MEASURES.items()),
                                "newest_id BIGINT"]),
    "key_counts": "source_table STRING, key_value STRING, occurrences BIGINT, first_id BIGINT, "
                  "newest_id BIGINT",
}

# The tables that running sums are made from.
RUNNING_OVER = {("gold", "emission_factors_fact"): "summary_parts",
                ("landing", "factor_raw"): "key_counts", ("landing", "estimate_raw"): "key_counts"}

# Partition columns of tables stored partitioned.  The fact is partitioned by
# year, so reports filtered on a year read only that year's files (the year
# dimension filter prunes fact partitions at run time). Silver estimates are
# partitioned by load, so that a fact load reads only those that are new to it.
PARTITION_COLUMNS = {("gold", "emission_factors_fact"): ["year_dim_id"],
                     ("running", "summary_parts"): ["year_dim_id"],
                     ("silver", "estimates"): ["silver_load"]}

# Tables that can be bucketed by their record id.  Joins and insert-if-absent anti joins
# on that id then read both sides bucket by bucket, without shuffling the
# stored table.  The bucket count is part of the table location, so a
# warehouse opened with another count uses other folders instead of
# misreading files bucketed differently.
BUCKET_COLUMNS = {("silver", "emission_factors"): "id", ("silver", "estimates"): "id"}

# Facts that no stored part of the summary covers yet, summed up like one.
NEW_PART_SQL = """SELECT {keys}, {measures}, MAX(emission_factors_fact_id) AS newest_id
FROM {{gold}}.emission_factors_fact
WHERE emission_factors_fact_id > (SELECT COALESCE(MAX(newest_id), 0) FROM {{running}}.summary_parts)
GROUP BY {keys}""".format(
    keys=", ".join(reports.PART_KEYS),
    measures=", ".join(f"{sql} AS {name}" for name, (_, sql) in reports.PART_MEASURES.items()))

# The reporting view: stored parts and new facts merged, with the dimensions' names.
VIEW_SQL = """SELECT {keys}, {measures}
FROM (SELECT {columns} FROM {{running}}.summary_parts UNION ALL {new}) {joins} GROUP BY {keys}""".format(
    keys=", ".join(reports.SUMMARY_KEYS), new=NEW_PART_SQL,
    columns=", ".join([*reports.PART_KEYS, *reports.PART_MEASURES, "newest_id"]),
    measures=", ".join(f"{sql} AS {name}" for name, sql in reports.MERGED_MEASURES.items()),
    joins=" ".join(f"JOIN {{gold}}.{d}_dim USING ({d}_dim_id)" for d in ("region", "sector", "year")))


def _fields(schema: str) -> list[tuple[str, str]]:
    parts = re.split(r",(?![^()]*\))", schema)
    return [tuple(p.strip().split(" ", 1)) for p in parts]


def columns_of(schema: str) -> list[str]:
    return [n for n, _ in _fields(schema)]


@dataclass
class Warehouse:
    """Catalog databases ``<prefix>landing``, ``<prefix>silver``,
    ``<prefix>gold`` (and ``<prefix>quarantine``) stored under ``root``."""

    spark: SparkSession
    root: str
    prefix: str = ""
    buckets: int | None = None

    # -- names ------------------------------------------------------------
    def db(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.db(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        suffix = f".b{self.buckets}" if self.buckets and (layer, table) in BUCKET_COLUMNS else ""
        return f"{self.root.rstrip('/')}/{layer}/{table}{suffix}"

    @property
    def view_name(self) -> str:
        return self.name("gold", reports.VIEW_NAME)

    @staticmethod
    def schema(layer: str, table: str) -> str:
        if (layer, table) == QUARANTINE[:2]:
            return QUARANTINE[2]
        if layer == "running":
            return RUNNING[table]
        return LAYERS[layer][table]

    # -- DDL --------------------------------------------------------------
    def _create_table(self, layer: str, table: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db(layer)} "
                       f"LOCATION '{self.root.rstrip('/')}/{layer}'")
        parts = PARTITION_COLUMNS.get((layer, table))
        partitioned = f"PARTITIONED BY ({', '.join(parts)}) " if parts else ""
        key = BUCKET_COLUMNS.get((layer, table))
        bucketed = f"CLUSTERED BY ({key}) INTO {self.buckets} BUCKETS " if self.buckets and key else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} "
                       f"({self.schema(layer, table)}) USING parquet {partitioned}{bucketed}"
                       f"LOCATION '{self.path(layer, table)}'")

    def create_layers(self) -> "Warehouse":
        """Create the three databases, their nine tables, the quarantine table,
        the running sums and the reporting view when absent.  Safe to call at any time."""
        for layer, tables in LAYERS.items():
            for t in tables:
                self._create_table(layer, t)
        self._create_table(*QUARANTINE[:2])
        for t in RUNNING:
            self._create_table("running", t)
        self.create_view()
        return self

    def create_view(self) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name} AS "
                       + VIEW_SQL.format(gold=self.db("gold"), running=self.db("running")))

    def summarise_new_facts(self) -> None:
        """Store the summary of facts added since the last call, so that the view
        needn't read them again. Without it the view is as right, but slower."""
        self._refresh_summary()
        self.append_frame("running", "summary_parts", self.spark.sql(
            NEW_PART_SQL.format(gold=self.db("gold"), running=self.db("running"))))

    def tables(self, layer: str) -> list[str]:
        return list(LAYERS[layer])

    # -- data -------------------------------------------------------------
    def table(self, layer: str, table: str) -> DataFrame:
        """The stored table.  The file listing is refreshed first, because a
        streaming micro-batch may have appended to it from another session."""
        name = self.name(layer, table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _refresh_summary(self) -> None:
        for t in LAYERS["gold"]:
            self.spark.catalog.refreshTable(self.name("gold", t))
        self.spark.catalog.refreshTable(self.name("running", "summary_parts"))

    def view(self) -> DataFrame:
        self._refresh_summary()
        return self.spark.table(self.view_name)

    def _ordered(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Columns matched by name, cast to the table's types, in table order
        (``insertInto`` is positional; partition columns come last)."""
        types = dict(_fields(self.schema(layer, table)))
        parts = PARTITION_COLUMNS.get((layer, table), [])
        order = [c for c in types if c not in parts] + parts
        out = df.select(*[F.col(c).cast(types[c]).alias(c) for c in order])
        key = BUCKET_COLUMNS.get((layer, table))
        if self.buckets and key:
            # Hash partitioning by the bucket key puts each bucket in one
            # task, so a load writes one file per bucket.
            out = out.repartition(self.buckets, key)
        return out

    def append(self, layer: str, table: str, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written, measured
        during the write."""
        obs = Observation(f"append_{table}")
        out = self._ordered(layer, table, df).observe(obs, F.count(F.lit(1)).alias("rows"))
        out.write.insertInto(self.name(layer, table))
        return int(obs.get.get("rows", 0) or 0)

    def append_frame(self, layer: str, table: str, df: DataFrame, overwrite: bool = False) -> None:
        """``append`` without a count. With ``overwrite`` the rows replace all that
        are stored; what was added up of the old ones is emptied before."""
        outdated = RUNNING_OVER.get((layer, table)) if overwrite else None
        if outdated:
            self.append_frame("running", outdated, self.spark.createDataFrame([], RUNNING[outdated]),
                              overwrite=True)
        # A session may overwrite only the partitions at hand; here all rows go.
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "static")
        try:
            self._ordered(layer, table, df).write.insertInto(self.name(layer, table),
                                                             overwrite=overwrite)
        finally:
            self.spark.conf.set(mode, before)

    @property
    def waiting(self) -> WaitingEstimates:
        return WaitingEstimates(self.spark, self.root)

    def max_id(self, layer: str, table: str, id_col: str) -> int:
        """Largest stored id (0 when empty): a single scalar."""
        v = self.table(layer, table).agg(F.max(id_col)).first()[0]
        return int(v or 0)

    def row_count(self, layer: str, table: str) -> int:
        return self.table(layer, table).count()

    def truncate(self, layer: str) -> None:
        """Empty every table of one layer; ids restart because new ids are
        numbered from the stored maximum."""
        self.waiting.forget()
        for t in LAYERS[layer]:
            empty = self.spark.createDataFrame([], self.schema(layer, t))
            self.append_frame(layer, t, empty, overwrite=True)

    def reset(self, layer: str) -> None:
        """Drop and recreate one layer's tables empty.  The view depends on
        gold, so it is dropped first and recreated afterwards.  The tables are
        external, so each is emptied through the catalog before it is dropped
        and registered again with its original schema."""
        self.waiting.forget()
        self.spark.sql(f"DROP VIEW IF EXISTS {self.view_name}")
        for t in LAYERS[layer]:
            empty = self.spark.createDataFrame([], self.schema(layer, t))
            self.append_frame(layer, t, empty, overwrite=True)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, t)}")
            self._create_table(layer, t)
        self.create_view()

    def view_readable(self) -> bool:
        try:
            self.view().limit(1).collect()
            return True
        except Exception:
            return False

    def counts(self) -> DataFrame:
        """One row per table of all three layers: layer, table_name, row_count."""
        rows = [(layer, t, self.row_count(layer, t)) for layer, ts in LAYERS.items() for t in ts]
        return self.spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT")


def open_warehouse(spark: SparkSession, root: str, prefix: str = "",
                   buckets: int | None = None) -> Warehouse:
    """Open (creating when absent) the warehouse at ``root``.  ``buckets``
    stores the silver tables bucketed by record id: about one bucket per
    256 MB of silver data keeps joins on that id shuffle-free.  Without it,
    loads write with the session's shuffle partitions."""
    return Warehouse(spark, root, prefix, buckets).create_layers()
