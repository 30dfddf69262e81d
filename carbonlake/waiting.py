"""Estimates that silver has and the emissions fact doesn't have yet.

An estimate reaches the fact once its factor, region, sector and year have
arrived. Each fact load keeps what is still waiting in a table of its own, and
notes up to which silver load it has read. The next one reads only later silver
loads and the waiting estimates, not all of silver.

Notes are only ever appended, after the facts. If a load stops in between, the
next one starts from the earlier note and finds the facts that are there already.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carbonlake.plans.silver import ESTIMATE_COLUMNS, ESTIMATE_SCHEMA

NOTES_SCHEMA = "noted BIGINT, system_code STRING, silver_load BIGINT, version STRING"


class WaitingEstimates:
    """The waiting estimates of the warehouse stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.notes, self.rows = (f"{root.rstrip('/')}/waiting/{t}" for t in ("notes", "estimates"))

    def _last(self, which: Column) -> Row | None:
        try:
            notes = self.spark.read.schema(NOTES_SCHEMA).parquet(self.notes)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return next(iter(notes.filter(which).orderBy(F.desc("noted")).head(1)), None)

    def _note(self, *note: str | int | None) -> None:
        last = self._last(F.lit(True))
        row = (last["noted"] + 1 if last else 1, *note)
        self.spark.createDataFrame([row], NOTES_SCHEMA).write.mode("append").parquet(self.notes)

    def candidates(self, estimates: DataFrame, system_code: str) -> DataFrame:
        """The rows of the silver table ``estimates`` that may lack a fact: all of
        them, if no fact load has been noted since the last ``forget``."""
        last = self._last((F.col("system_code") == system_code) | F.col("system_code").isNull())
        if last is None or last["system_code"] is None:
            return estimates.select(*ESTIMATE_COLUMNS)
        later = estimates.filter(F.col("silver_load") > last["silver_load"]).select(*ESTIMATE_COLUMNS)
        waiting = self.spark.read.schema(ESTIMATE_SCHEMA).parquet(f"{self.rows}/{last['version']}")
        return later.unionByName(waiting)

    def keep(self, remaining: DataFrame, system_code: str, silver_load: int) -> None:
        """Store what is waiting after a fact load that has read silver up to
        ``silver_load``."""
        version = uuid.uuid4().hex
        remaining.select(*ESTIMATE_COLUMNS).write.parquet(f"{self.rows}/{version}")
        self._note(system_code, silver_load, version)

    def forget(self) -> None:
        """Let the next fact load read all of silver again, because silver or the
        fact was emptied."""
        if self._last(F.lit(True)) is not None:
            self._note(None, None, None)
