"""Data-quality checks and lineage audits over landing, silver and gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.functions import json as jf
from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE
from carbonlake.functions.regions import with_country
from carbonlake.functions.time import utc_date
from carbonlake.model import EmissionsModel
from carbonlake.operators.dedup import first_wins
from carbonlake.operators.surrogate import dense_ids_by_number
from carbonlake.plans import silver
from carbonlake.session import written
from carbonlake.sources.landing import Landing


def _model(spark, landing_dir, system_code=DEFAULT_SYSTEM_CODE) -> EmissionsModel:
    return EmissionsModel.at(spark, landing_dir, system_code, materialize=True)


def country_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every region code of silver factors and estimates with its country
    and whether it matched by code, by parent code or not at all."""
    m = _model(spark, landing_dir)
    codes = (m.silver_factors.select(F.col("region").alias("region_code"))
             .unionByName(m.silver_estimates.select(F.col("region").alias("region_code")))
             .filter(F.col("region_code").isNotNull()).distinct())
    return with_country(codes, "region_code", m.landing.country_codes, matched_col="matched_by")


def surrogate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dense ids in landing order for the silver winners of both landing tables."""
    m = _model(spark, landing_dir)
    f = silver.winners(m.parsed_factors, ["id"]).select(
        F.lit("factor").alias("source_table"), F.col("id").alias("record_id"),
        F.col("landing_id"))
    e = silver.winners(m.parsed_estimates, ["id"]).select(
        F.lit("estimate").alias("source_table"), F.col("id").alias("record_id"),
        F.col("landing_id"))
    return dense_ids_by_number(f.unionByName(e), "seq", "landing_id",
                               partition_by=["source_table"], checkpoint=True).select(
        "source_table", "record_id", "landing_id", "seq")


def distinct_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Natural keys feeding the dimensions: landed regions, silver sectors
    (NULL once) and silver years."""
    m = _model(spark, landing_dir)
    regions = silver.landed_regions(m.landing.factor_raw).select(
        F.lit("region").alias("kind"), F.col("region_code").alias("value"))
    sectors = m.silver_factors.select(F.lit("sector").alias("kind"), F.col("sector").alias("value"))
    years = m.silver_factors.filter(F.col("year").isNotNull()).select(
        F.lit("year").alias("kind"), F.col("year").cast("string").alias("value"))
    return regions.unionByName(sectors).unionByName(years).distinct()


def daily_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Winners when factor landings are loaded one UTC day at a time,
    insert-if-absent, in day order.

    Loading day d inserts the ids not stored by earlier days, taking the
    lowest accepted landing id of day d; so a record's stored row is its
    accepted row of the earliest day, lowest landing id within that day.
    That is computed here in one aggregation instead of one job per day;
    ``carbonlake.jobs.replay_by_day`` runs the day-by-day loads.
    """
    m = _model(spark, landing_dir)
    acc = silver.accepted(m.parsed_factors).select(
        "id", utc_date("fetched_at").alias("load_day"), "landing_id")
    by_day = acc.groupBy("id").agg(F.min(F.struct("load_day", "landing_id")).alias("w"),
                                   F.min("landing_id").alias("one_shot"))
    return by_day.select("id", F.col("w.landing_id").alias("landing_id"),
                         F.col("w.load_day").alias("load_day"),
                         (F.col("w.landing_id") != F.col("one_shot")).alias("changed_vs_one_shot"))


def landed_keys(landing: Landing) -> DataFrame:
    """source_table, key_value and landing_id of every landed JSON object with a record key."""
    paths = {"factor_raw": "$.id", "estimate_raw": "$.emission_factor.id"}
    f, e = (silver.parse_fields(landing.table(t), {"key_value": p}).withColumn("source_table", F.lit(t))
            for t, p in paths.items())
    return f.unionByName(e).filter(F.col("is_object") & F.col("key_value").isNotNull())


def unique_key_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Record keys landed more than once, per landing table."""
    return (landed_keys(_model(spark, landing_dir).landing).groupBy("source_table", "key_value")
                .agg(F.count(F.lit(1)).alias("occurrences"), F.min("landing_id").alias("first_id"))
                .filter(F.col("occurrences") > 1))


def orphans(estimates: DataFrame, factors: DataFrame, regions: DataFrame) -> DataFrame:
    """Ids, regions and years of silver estimates that the factor side doesn't have."""
    parents = {"id": factors.select("id"),
               "region": regions.select(F.col("region_code").alias("region")),
               "year": factors.select("year").distinct()}

    def of(column: str) -> DataFrame:
        # Many estimates share a region or year: they are counted before the lookup.
        counts = (estimates.where(F.col(column).isNotNull())
                  .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))
        return counts.join(parents[column], column, "left_anti").select(
            F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"), "rows")

    return of("id").unionByName(of("region")).unionByName(of("year"))


def foreign_key_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver estimate ids, regions and years with no parent on the factor side."""
    m = _model(spark, landing_dir)
    return orphans(m.silver_estimates, m.silver_factors, m.silver_regions)


def estimate_drop_reasons(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For every silver estimate, whether it reached the fact or which lookup dropped it."""
    m = _model(spark, landing_dir)
    e = m.silver_estimates.select("id", "region", "year")
    f = m.silver_factors.select("id", F.lit(True).alias("_has_factor"), F.col("sector").alias("_sector"))
    r = m.region_dim.select(F.col("region_code").alias("region"), F.lit(True).alias("_has_region"))
    y = m.year_dim.select("year", F.lit(True).alias("_has_year"))
    j = e.join(f, "id", "left").join(r, "region", "left").join(y, "year", "left")
    outcome = (F.when(F.col("_has_factor").isNull(), "no_factor")
                .when(F.col("_has_region").isNull(), "no_region")
                .when(F.col("_sector").isNull(), "no_sector")
                .when(F.col("_has_year").isNull(), "no_year")
                .otherwise("fact"))
    return j.select("id", outcome.alias("outcome"))


def estimate_name_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Joined estimates whose name, region or year differs from the factor's,
    with the value the fact keeps."""
    m = _model(spark, landing_dir)
    e = m.silver_estimates.alias("e")
    f = m.silver_factors.alias("f")
    j = e.join(f, F.col("e.id") == F.col("f.id"))
    checks = F.array(
        F.struct(F.lit("name").alias("field"), F.col("f.name").alias("factor_value"),
                 F.col("e.emission_factor_name").alias("estimate_value"),
                 F.lit("factor").alias("fact_uses")),
        F.struct(F.lit("region").alias("field"), F.col("f.region").alias("factor_value"),
                 F.col("e.region").alias("estimate_value"), F.lit("estimate").alias("fact_uses")),
        F.struct(F.lit("year").alias("field"), F.col("f.year").cast("string").alias("factor_value"),
                 F.col("e.year").cast("string").alias("estimate_value"),
                 F.lit("estimate").alias("fact_uses")),
    )
    x = j.select(F.col("e.id").alias("id"), F.explode(checks).alias("c"))
    return (x.filter(~F.col("c.factor_value").eqNullSafe(F.col("c.estimate_value")))
             .select("id", "c.field", "c.factor_value", "c.estimate_value", "c.fact_uses"))


COMPARED_FIELDS = ["activity_id", "name", "sector", "category", "source", "region", "year",
                   "unit_type", "unit", "factor"]


def factor_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Later accepted landings of a record whose typed content differs from
    the stored first version, with the fields that changed."""
    m = _model(spark, landing_dir)
    acc = silver.accepted(m.parsed_factors).select("landing_id", *silver.FACTOR_COLUMNS)
    win = first_wins(acc, "id", "landing_id").select(
        F.col("id").alias("_wid"), F.col("landing_id").alias("winner_id"),
        *[F.col(c).alias(f"_w_{c}") for c in COMPARED_FIELDS])
    later = acc.join(win, acc["id"] == win["_wid"]).filter(F.col("landing_id") > F.col("winner_id"))
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_w_{c}")), F.lit(c))
                                 for c in COMPARED_FIELDS]), lambda x: x.isNotNull())
    return (later.select(F.col("id").alias("record_id"), "winner_id", "landing_id",
                         changed.alias("changed"))
                 .filter(F.size("changed") > 0))


def duplicate_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing rows whose payload equals (as a JSON value) an earlier landed one.

    Payloads are compared by a SHA-256 digest of their canonical JSON text,
    so the shuffle carries 32 bytes per row instead of the payload. Digests are
    stored, because finding the first rows and then the repeats reads them twice."""
    m = _model(spark, landing_dir)

    def digests(df, name):
        base = df.select(F.col("id").alias("landing_id"), "raw_data")
        p = jf.parse_once(base, ["landing_id"], lambda v: {"text": jf.value_text(v)})
        return p.filter(F.col("text").isNotNull()).select(
            F.lit(name).alias("source_table"), "landing_id",
            F.unhex(F.sha2(jf.without_exponents(F.col("text")), 256)).alias("digest"))

    rows = written(digests(m.landing.factor_raw, "factor_raw").unionByName(
        digests(m.landing.estimate_raw, "estimate_raw")), "payload-digests")
    first = rows.groupBy("source_table", "digest").agg(F.min("landing_id").alias("first_id"),
                                                       F.count(F.lit(1)).alias("_n"))
    repeated = first.filter(F.col("_n") > 1).drop("_n")
    return (rows.join(repeated, ["source_table", "digest"])
                .filter(F.col("landing_id") > F.col("first_id"))
                .select("source_table", F.col("landing_id").alias("id"), "first_id"))


def region_normalization_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each landed region code with its country and its first problem:
    empty, white space, lower case, sub-national, unknown, or ok."""
    m = _model(spark, landing_dir)
    p = silver.parse_fields(m.landing.factor_raw, {"region_code": "$.region"})
    counts = (p.filter(F.col("is_object") & F.col("region_code").isNotNull())
               .groupBy("region_code").agg(F.count(F.lit(1)).alias("rows")))
    c = with_country(counts, "region_code", m.landing.country_codes, matched_col="_matched")
    code = F.col("region_code")
    issue = (F.when(code == "", "empty")
              .when(code.rlike(r"^\s|\s$"), "white_space")
              .when(code.rlike(r"\p{Ll}"), "lower_case")
              .when(F.col("_matched") == "parent", "sub_national")
              .when(F.col("country_name") == "Unknown", "unknown")
              .otherwise("ok"))
    return c.select("region_code", "country_name", issue.alias("issue"), "rows")


# Expected JSON type of each checked payload field.
EXPECTED_TYPES = {
    "id": "string", "activity_id": "string", "name": "string", "sector": "string",
    "category": "string", "source": "string", "region": "string", "unit_type": "string",
    "unit": "string", "access_type": "string", "_sector": "string",
    "year": "integer", "year_released": "integer",
    "factor": "number", "uncertainty": "number",
    "scopes": "array", "supported_calculation_methods": "array", "data_quality_flags": "array",
    "constituent_gases": "object",
}


def payload_schema_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Payload fields whose JSON type differs from the expected record schema;
    a payload that is not a JSON object gives one row with found 'invalid'."""
    m = _model(spark, landing_dir)
    base = m.landing.factor_raw.select(F.col("id").alias("landing_id"), "raw_data")

    p = jf.read_fields(base, ["landing_id"], ", ".join(f"`{n}`: VARIANT" for n in EXPECTED_TYPES),
                       lambda v: {"is_object": v.isNotNull(),
                                  **{f"t_{n}": jf.type_name(v[n], n) for n in EXPECTED_TYPES}})
    checks = []
    for name, expected in EXPECTED_TYPES.items():
        t = F.col(f"t_{name}")
        ok = t.isNull() | (t == "null") | (t == expected)
        if expected == "number":
            ok = ok | (t == "integer")
        checks.append(F.when(~ok, F.struct(F.lit(name).alias("field"), t.alias("found"))))
    bad = F.when(~F.col("is_object"),
                 F.array(F.struct(F.lit("").alias("field"), F.lit("invalid").alias("found"))))\
        .otherwise(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return (p.select("landing_id", F.explode(bad).alias("b"))
             .select(F.col("landing_id").alias("id"), "b.field", "b.found"))


def factor_payload_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Non-promoted payload fields of the winning factor records."""
    m = _model(spark, landing_dir)
    base = m.landing.factor_raw.select(F.col("id").alias("landing_id"), "fetched_at",
                                                 "raw_data", F.col("sector").alias("landing_sector"))

    gases = ("co2", "ch4", "n2o", "co2e_total")
    lists = ("scopes", "supported_calculation_methods", "data_quality_flags")
    schema = ", ".join([
        silver.FACTOR_PAYLOAD, f"constituent_gases: STRUCT<{', '.join(f'{g}: VARIANT' for g in gases)}>",
        *[f"{c}: VARIANT" for c in lists], "data_version: STRUCT<status: STRING>",
        "year_released: VARIANT", "uncertainty: VARIANT", "_sector: STRING", "description: STRING"])

    def fields(v: Column) -> dict[str, Column]:
        typed = silver.factor_fields(v)
        return {
            "id": typed["id"], "reason": typed["reason"],
            **{g: F.try_variant_get(v["constituent_gases"][g], "$", "double") for g in gases},
            **{c: jf.string_array(v[c], "$") for c in lists},
            "data_version_status": v["data_version"]["status"],
            "year_released": F.try_variant_get(v["year_released"], "$", "int"),
            "uncertainty": F.try_variant_get(v["uncertainty"], "$", "double"),
            "requested_sector": v["_sector"],
            "description": v["description"],
        }

    p = jf.read_fields(base, ["landing_id"], schema, fields)
    cols = ["co2", "ch4", "n2o", "co2e_total", "scopes", "supported_calculation_methods",
            "data_quality_flags", "data_version_status", "year_released", "uncertainty",
            "requested_sector", "description"]
    return silver.winners(p, cols).select("id", *cols)


def quarantine_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refused landing rows per table, reason and UTC landing day, with the
    landing id range, to follow data quality over time."""
    m = _model(spark, landing_dir)
    f = (m.parsed_factors.filter(F.col("reason").isNotNull())
         .select(F.lit("factor_raw").alias("source_table"), "landing_id", "fetched_at", "reason"))
    e = (m.parsed_estimates.filter(F.col("reason").isNotNull())
         .select(F.lit("estimate_raw").alias("source_table"), "landing_id", "fetched_at", "reason"))
    return (f.unionByName(e)
             .groupBy("source_table", "reason", utc_date("fetched_at").alias("landing_day"))
             .agg(F.count(F.lit(1)).alias("rows"), F.min("landing_id").alias("first_id"),
                  F.max("landing_id").alias("last_id")))
