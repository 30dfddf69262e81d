"""Silver layer: typed, deduplicated rows from the landing tables.

Each landing payload is parsed once.  A row that cannot become a silver row
is refused with the first reason it fails; refused rows go to quarantine and
never win.  Among accepted rows, the lowest landing id wins per record id,
so later landings (re-fetches with changed content) never replace a stored
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.functions import json as jf
from carbonlake.functions.regions import with_country
from carbonlake.operators.dedup import first_wins

FACTOR_COLUMNS = ["id", "activity_id", "name", "sector", "category", "source", "region",
                  "year", "unit_type", "unit", "factor"]
FACTOR_SCHEMA = ("id STRING, activity_id STRING, name STRING, sector STRING, category STRING, "
                 "source STRING, region STRING, year INT, unit_type STRING, unit STRING, "
                 "factor DECIMAL(36,18)")
ESTIMATE_COLUMNS = ["id", "activity_id", "emission_factor_name", "region", "year", "source",
                    "co2e", "co2e_unit", "activity_value", "activity_unit"]
ESTIMATE_SCHEMA = ("id STRING, activity_id STRING, emission_factor_name STRING, region STRING, "
                   "year INT, source STRING, co2e DECIMAL(36,18), co2e_unit STRING, "
                   "activity_value DECIMAL(36,18), activity_unit STRING")
# The payload fields that silver rows are made of. Keys and numbers keep their type.
FACTOR_PAYLOAD = ", ".join(f"{c}: {'VARIANT' if c in ('id', 'year', 'factor') else 'STRING'}"
                           for c in FACTOR_COLUMNS)
ESTIMATE_PAYLOAD = ("co2e: VARIANT, co2e_unit: STRING, emission_factor: STRUCT<id: VARIANT, "
                    "activity_id: STRING, name: STRING, region: STRING, year: VARIANT, "
                    "source: STRING>, activity_data: STRUCT<activity_value: VARIANT, "
                    "activity_unit: STRING>")
REGION_SCHEMA = "region_code STRING, country_name STRING"
REJECT_SCHEMA = "source_table STRING, id BIGINT, reason STRING"


def _landing_cols(landing: DataFrame, *extra) -> DataFrame:
    return landing.select(F.col("id").alias("landing_id"), "fetched_at", "raw_data", *extra)


def factor_fields(v: Column) -> dict[str, Column]:
    """The silver fields and the reason for refusal, of the fields that
    ``FACTOR_PAYLOAD`` names."""
    year, year_ok = jf.strict_int(v["year"])
    factor, factor_ok = jf.strict_decimal(v["factor"], "factor")
    rid = jf.text(v["id"], "$")
    reason = (F.when(v.isNull(), F.lit("invalid_json"))
              .when(rid.isNull(), F.lit("missing_id"))
              .when(~year_ok, F.lit("bad_year"))
              .when(~factor_ok, F.lit("bad_factor")))
    typed = {"id": rid, "year": year, "factor": factor}
    return {"is_object": v.isNotNull(), **{c: typed.get(c, v[c]) for c in FACTOR_COLUMNS},
            "reason": reason}


def parse_factors(factor_raw: DataFrame) -> DataFrame:
    """Every factor landing row, typed, with ``reason`` NULL when accepted.

    Columns: landing_id, fetched_at, landing_sector, is_object, the eleven
    silver fields and reason ('invalid_json', 'missing_id', 'bad_year',
    'bad_factor').
    """
    base = _landing_cols(factor_raw, F.col("sector").alias("landing_sector"))
    return jf.read_fields(base, ["landing_id", "fetched_at", "landing_sector"], FACTOR_PAYLOAD,
                          factor_fields)


def estimate_fields(v: Column) -> dict[str, Column]:
    factor, activity = v["emission_factor"], v["activity_data"]
    year, year_ok = jf.strict_int(factor["year"])
    co2e, co2e_ok = jf.strict_decimal(v["co2e"], "co2e")
    amount, amount_ok = jf.strict_decimal(activity["activity_value"], "activity_data.activity_value")
    rid = jf.text(factor["id"], "$")
    reason = (F.when(v.isNull(), F.lit("invalid_json"))
              .when(rid.isNull(), F.lit("missing_id"))
              .when(~year_ok, F.lit("bad_year"))
              .when(~co2e_ok, F.lit("bad_co2e"))
              .when(~amount_ok, F.lit("bad_activity_value")))
    return {
        "is_object": v.isNotNull(),
        "id": rid,
        "activity_id": factor["activity_id"],
        "emission_factor_name": factor["name"],
        "region": factor["region"],
        "year": year,
        "source": factor["source"],
        "co2e": co2e,
        "co2e_unit": v["co2e_unit"],
        "activity_value": amount,
        "activity_unit": activity["activity_unit"],
        "reason": reason,
    }


def parse_estimates(estimate_raw: DataFrame) -> DataFrame:
    """Every estimate landing row, typed, with ``reason`` NULL when accepted.

    Reasons in order: 'invalid_json', 'missing_id' (no emission_factor.id,
    which includes error items), 'bad_year', 'bad_co2e', 'bad_activity_value'.
    """
    return jf.read_fields(_landing_cols(estimate_raw), ["landing_id", "fetched_at"],
                          ESTIMATE_PAYLOAD, estimate_fields)


def parse_fields(landing: DataFrame, fields: dict[str, str], extra=()) -> DataFrame:
    """Landing rows with ``is_object`` and the given text fields (output name ->
    JSON path, of at most two keys), read once per row."""
    base = _landing_cols(landing, *extra)
    names = [c for c in base.columns if c not in ("fetched_at", "raw_data", "landing_id")]
    tree: dict[str, list[str]] = {}
    for path in fields.values():
        top, *below = path.removeprefix("$.").split(".")
        tree.setdefault(top, []).extend(below)
    schema = ", ".join(
        f"`{top}`: " + (f"STRUCT<{', '.join(f'`{k}`: VARIANT' for k in dict.fromkeys(below))}>"
                        if below else "VARIANT") for top, below in tree.items())

    def make(v: Column) -> dict[str, Column]:
        out = {"is_object": v.isNotNull()}
        for name, path in fields.items():
            field = v
            for key in path.removeprefix("$.").split("."):
                field = field[key]
            out[name] = jf.text(field, "$")
        return out

    return jf.read_fields(base, ["landing_id", "fetched_at", *names], schema, make)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def winners(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted rows, one per record id: the lowest landing id wins.
    Columns: ``columns`` plus landing_id."""
    acc = accepted(parsed).select("landing_id", "id", *[c for c in columns if c != "id"])
    return first_wins(acc, "id", "landing_id")


def silver_factors(factor_raw: DataFrame) -> DataFrame:
    """One typed row per factor record id (first accepted landing wins)."""
    return winners(parse_factors(factor_raw), FACTOR_COLUMNS).select(*FACTOR_COLUMNS)


def silver_estimates(estimate_raw: DataFrame) -> DataFrame:
    """One typed row per estimate factor id (first accepted landing wins).
    Orphan ids, with no factor record, are kept."""
    return winners(parse_estimates(estimate_raw), ESTIMATE_COLUMNS).select(*ESTIMATE_COLUMNS)


def landed_regions(factor_raw: DataFrame) -> DataFrame:
    """Distinct non-null region codes over every factor payload that is a JSON
    object, including rows refused or superseded elsewhere."""
    p = parse_fields(factor_raw, {"region_code": "$.region"})
    return (p.filter(F.col("is_object") & F.col("region_code").isNotNull())
             .select("region_code").distinct())


def silver_regions(factor_raw: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Each landed region code with its country name (exact code, then parent
    code, else 'Unknown').  The lookup runs once per distinct code."""
    return with_country(landed_regions(factor_raw), "region_code", country_codes)


def regions_from_parsed(parsed_factors: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``silver_regions`` from already parsed factor rows (``parse_factors``)."""
    codes = (parsed_factors.filter(F.col("is_object") & F.col("region").isNotNull())
             .select(F.col("region").alias("region_code")).distinct())
    return with_country(codes, "region_code", country_codes)


def rejected_records(factor_raw: DataFrame, estimate_raw: DataFrame) -> DataFrame:
    """Refused landing rows of both tables with the first failing check."""
    f = (parse_factors(factor_raw).filter(F.col("reason").isNotNull())
         .select(F.lit("factor_raw").alias("source_table"), F.col("landing_id").alias("id"), "reason"))
    e = (parse_estimates(estimate_raw).filter(F.col("reason").isNotNull())
         .select(F.lit("estimate_raw").alias("source_table"), F.col("landing_id").alias("id"), "reason"))
    return f.unionByName(e)


def dedup_first_wins(factor_raw: DataFrame) -> DataFrame:
    """Earliest landing per record id over JSON-object rows with an id, with
    the number of copies.  Landing id decides, not landing time."""
    p = parse_fields(factor_raw, {"record_id": "$.id"})
    rows = (p.filter(F.col("is_object") & F.col("record_id").isNotNull())
             .select("record_id", "landing_id", "fetched_at"))
    w = first_wins(rows, "record_id", "landing_id", count_col="copies")
    return w.select("record_id", F.col("landing_id").alias("id"), "fetched_at", "copies")
