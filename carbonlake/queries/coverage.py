"""Which factor records have estimates, and whether the two agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.functions import json as jf
from carbonlake.model import EmissionsModel
from carbonlake.operators.surrogate import dense_ids_by_number
from carbonlake.plans import reports, silver
from carbonlake.sources.estimates import BATCH_SIZE, request_json

BACKLOG_DATA_VERSION = "20.20"

# Energy units in kWh.
KWH = {"kWh": 1.0, "MWh": 1000.0, "GJ": 1000 / 3.6, "MMBTU": 1000 / 3.412142,
       "therm": 100 / 3.412142}


def _model(spark: SparkSession, landing_dir: str) -> EmissionsModel:
    return EmissionsModel.at(spark, landing_dir, materialize=True)


def estimate_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of Energy factor records with an estimate, and with a fact, for
    each sector and year of the factors."""
    m = _model(spark, landing_dir)
    estimates = m.silver_estimates.select("id", F.lit(1).alias("has_estimate"))
    facts = m.star.select("id", F.lit(1).alias("has_fact"))
    return (m.silver_factors.where("unit_type = 'Energy'").select("id", "sector", "year")
            .join(estimates, "id", "left").join(facts, "id", "left")
            .groupBy("sector", "year")
            .agg(F.count("*").alias("records"), F.count("has_estimate").alias("estimated"),
                 F.count("has_fact").alias("in_fact"))
            .select("*", (F.col("estimated") / F.col("records")).alias("estimated_share"),
                    (F.col("in_fact") / F.col("records")).alias("fact_share")))


def estimate_backlog(spark: SparkSession, landing_dir: str,
                     data_version: str = BACKLOG_DATA_VERSION) -> DataFrame:
    """Batches of estimate requests for Energy factor records without an answer.

    A request names activity, region and year, so records that share them share
    one request, and an estimate for any of them answers it."""
    m = _model(spark, landing_dir)
    named = ["activity_id", "region", "year"]
    wanted = silver.winners(m.parsed_factors, silver.FACTOR_COLUMNS).where(
        "unit_type = 'Energy' AND activity_id IS NOT NULL")
    requests = (wanted.join(m.silver_estimates.select("id"), "id", "left_anti")
                .groupBy(*named).agg(F.min("landing_id").alias("first_id"),
                                     F.array_sort(F.collect_list("id")).alias("record_ids")))
    answered = m.silver_estimates.select(*[F.col(c).alias(f"_{c}") for c in named]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in named]
    ranked = dense_ids_by_number(requests.join(answered, same, "left_anti"), "_rank", "first_id",
                                 checkpoint=True)
    values = [F.to_json(F.col(c).cast("variant")) for c in named]
    return ranked.select(
        (F.floor((F.col("_rank") - 1) / BATCH_SIZE) + 1).cast("int").alias("batch_no"),
        F.pmod(F.col("_rank") - 1, F.lit(BATCH_SIZE)).cast("int").alias("position"),
        *named, "record_ids", request_json(*values, data_version).alias("request"))


def factor_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each stored factor beside the one that its estimate implies."""
    m = _model(spark, landing_dir)
    kwh = F.create_map(*[F.lit(x) for pair in KWH.items() for x in pair])
    factors = m.silver_factors.select("id", "unit", "factor")
    start = F.concat("co2e_unit", F.lit("/"))
    per = F.when(F.startswith("unit", start), F.substr("unit", F.length(start) + 1))
    amount = F.col("activity_value").cast("double") * F.try_element_at(kwh, F.col("activity_unit"))
    implied = F.when(amount != 0, F.col("co2e").cast("double") / amount * F.try_element_at(kwh, per))
    factor = F.col("factor").cast("double")
    return (m.silver_estimates.select("id", "co2e", "co2e_unit", "activity_value", "activity_unit")
            .join(factors, "id")
            .select("id", "unit", "factor", implied.alias("implied_factor"))
            .withColumn("ratio", F.when(factor != 0, F.col("implied_factor") / factor)))


def _number(field: Column) -> Column:
    return F.when(jf.type_name(field).isin("integer", "number"),
                  F.try_variant_get(field, "$", "double"))


def ghg_scope_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Average CO2e and its gases per country, reporting scope and year. A fact
    counts under each scope of its factor."""
    m = _model(spark, landing_dir)
    gases = ["co2", "ch4", "n2o"]

    def winning(raw: DataFrame, schema: str, typed, more) -> DataFrame:
        base = raw.select(F.col("id").alias("landing_id"), "raw_data")

        def fields(v: Column) -> dict[str, Column]:
            parsed = typed(v)
            return {"id": parsed["id"], "reason": parsed["reason"]} | more(v)

        rows = jf.read_fields(base, ["landing_id"], schema, fields)
        names = [c for c in rows.columns if c not in ("landing_id", "id", "reason")]
        return silver.winners(rows, names).select("id", *names)

    scopes = winning(m.landing.factor_raw, f"{silver.FACTOR_PAYLOAD}, scopes: VARIANT",
                     silver.factor_fields, lambda v: {"scopes": jf.string_array(v["scopes"], "$")})
    gas_fields = ", ".join(f"{g}: VARIANT" for g in gases)
    parts = winning(m.landing.estimate_raw,
                    f"{silver.ESTIMATE_PAYLOAD}, constituent_gases: STRUCT<{gas_fields}>",
                    silver.estimate_fields,
                    lambda v: {g: _number(v["constituent_gases"][g]) for g in gases})
    distinct = F.array_distinct(F.filter("scopes", lambda s: s.isNotNull()))
    return (m.star.select("id", "country_name", "year", "co2e", "co2e_unit")
            .join(scopes, "id").join(parts, "id")
            .select("country_name", F.explode_outer(distinct).alias("scope"), "year", "co2e_unit",
                    "co2e", *gases)
            .groupBy("country_name", "scope", "year", "co2e_unit")
            .agg(F.count("*").alias("facts"), F.expr(reports.AVG_CO2E).alias("avg_co2e"),
                 *[F.avg(g).alias(f"avg_{g}") for g in gases]))
