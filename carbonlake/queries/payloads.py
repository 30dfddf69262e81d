"""What landed payloads really carry, without a list of expected fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.functions import json as jf
from carbonlake.session import written
from carbonlake.sources.landing import Landing


def payload_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every field of landed JSON objects by table, path and JSON type, with the
    number of landing rows and their first and last landing time.

    Objects are opened level by level. Only the nested ones are written for the next
    level, so payloads are read twice whatever their depth."""
    landing = Landing(spark, landing_dir)
    at = F.lit("").alias("at")
    objects = reduce(DataFrame.unionByName, [
        jf.parse_once(landing.table(t), ["fetched_at"], lambda v: {"object": v})
        .select(F.lit(t).alias("source_table"), "fetched_at", at, "object")
        for t in ("factor_raw", "estimate_raw")])
    levels = []
    while True:
        fields = _fields(objects)
        levels.append(written(fields.groupBy("source_table", "path", "json_type").agg(
            F.count(F.lit(1)).alias("rows"), F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched")), "payload-fields"))
        objects = written(fields.where("json_type = 'object'").select(
            "source_table", "fetched_at", F.col("path").alias("at"), F.col("value").alias("object")),
            "nested-objects")
        if objects.isEmpty():
            return reduce(DataFrame.unionByName, levels)


def _fields(objects: DataFrame) -> DataFrame:
    """One row for each member of ``object``, with its JSON Pointer and JSON type.
    Elements of arrays have no name and are left out."""
    members = objects.sparkSession.tvf.variant_explode(F.col("object").outer()).toDF("n", "name", "value")
    name = F.replace(F.replace("name", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
    kind = jf.type_name(F.col("value"))
    return objects.lateralJoin(members).where(F.col("name").isNotNull()).select(
        "source_table", "fetched_at", F.concat("at", F.lit("/"), name).alias("path"),
        F.when(kind == "integer", "number").otherwise(kind).alias("json_type"), "value")
