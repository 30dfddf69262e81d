"""Estimate requests and saved batch-estimate responses.

Factor records whose unit type is exactly ``Energy`` are sent for an
estimate standardised to 1000 kWh.  Requests go out in batches of at most
100, and each saved response holds the result items in request order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.functions import json as jf
from carbonlake.operators.surrogate import dense_ids, dense_ids_by_number

BATCH_SIZE = 100
# Data version sent with every request by default (as in the saved requests).
DEFAULT_DATA_VERSION = "^8"
STANDARD_ENERGY = 1000
STANDARD_ENERGY_UNIT = "kWh"


def energy_rows(factor_raw: DataFrame) -> DataFrame:
    """Factor landing rows whose payload's ``unit_type`` is the JSON string
    ``Energy`` exactly, with the fields a request needs (as VARIANTs).
    No deduplication: each landing of a record is kept."""
    base = factor_raw.select(F.col("id").alias("landing_id"), "raw_data")

    def fields(v: Column) -> dict[str, Column]:
        return {
            "unit_type_type": F.schema_of_variant(v["unit_type"]),
            "unit_type": jf.text(v["unit_type"], "$"),
            "record_id": jf.text(v["id"], "$"),
            "activity_id": jf.text(v["activity_id"], "$"),
            "region": jf.text(v["region"], "$"),
            "year_text": jf.text(v["year"], "$"),
            "activity_json": F.to_json(v["activity_id"]),
            "region_json": F.to_json(v["region"]),
            "year_json": F.to_json(v["year"]),
        }

    p = jf.read_fields(base, ["landing_id"],
                       ", ".join(f"{c}: VARIANT" for c in ("id", "unit_type", "activity_id", "region", "year")), fields)
    return p.filter((F.col("unit_type_type") == "STRING") & (F.col("unit_type") == "Energy"))


def energy_factors(factor_raw: DataFrame) -> DataFrame:
    return energy_rows(factor_raw).select(F.col("landing_id").alias("id"), "record_id",
                                          "activity_id", "region", "year_text")


def request_json(activity: Column, region: Column, year: Column, data_version: str) -> Column:
    """The request body for one factor, values kept with their JSON types and
    a missing region or year written as JSON null."""
    return F.concat(
        F.lit('{"emission_factor": {"activity_id": '), _json_or_null_text(activity),
        F.lit(', "data_version": '), F.to_json(F.lit(data_version).cast("variant")),
        F.lit(', "region": '), _json_or_null_text(region),
        F.lit(', "year": '), _json_or_null_text(year),
        F.lit('}, "parameters": {"energy": %d, "energy_unit": "%s"}}'
              % (STANDARD_ENERGY, STANDARD_ENERGY_UNIT)))


def _json_or_null_text(json_text: Column) -> Column:
    return F.coalesce(json_text, F.lit("null"))


def estimate_requests(factor_raw: DataFrame, data_version: str = DEFAULT_DATA_VERSION) -> DataFrame:
    """One request per Energy landing row, keyed by landing id.  A record
    without ``activity_id`` fails the job."""
    rows = energy_rows(factor_raw)
    msg = F.concat(F.lit("factor landing row "), F.col("landing_id").cast("string"),
                   F.lit(" has no activity_id"))
    activity = F.when(F.col("activity_id").isNull(), F.raise_error(msg)).otherwise(
        F.col("activity_json"))
    return rows.select(F.col("landing_id").alias("id"),
                       request_json(activity, F.col("region_json"), F.col("year_json"),
                                    data_version).alias("request"))


def estimate_batches(factor_raw: DataFrame, from_id: int, to_id: int,
                     data_version: str = DEFAULT_DATA_VERSION) -> DataFrame:
    """Requests of landing ids in [from_id, to_id], in landing order, cut into
    consecutive batches of 100."""
    sel = factor_raw.filter((F.col("id") >= from_id) & (F.col("id") <= to_id))
    req = estimate_requests(sel, data_version)
    ranked = dense_ids_by_number(req, "_rank", "id", checkpoint=True)
    return ranked.select(
        (F.floor((F.col("_rank") - 1) / BATCH_SIZE) + 1).cast("int").alias("batch_no"),
        F.pmod(F.col("_rank") - 1, F.lit(BATCH_SIZE)).cast("int").alias("position"),
        "id", "request")


def request_duplicates(factor_raw: DataFrame, data_version: str = DEFAULT_DATA_VERSION) -> DataFrame:
    """Request values sent by two or more distinct record ids (a NULL record id
    counts as a distinct sender per row).

    Landings are first collapsed to distinct (request, sender) pairs with a
    count, so repeated landings of one record never travel further; the
    id list of a request holds each distinct record id once."""
    rows = energy_rows(factor_raw)
    canon = jf.canonical(jf.parse(request_json(F.col("activity_json"), F.col("region_json"),
                                            F.col("year_json"), data_version)))
    sender = F.coalesce(F.col("record_id"),
                        F.concat(F.lit("\u0000null:"), F.col("landing_id").cast("string")))
    pairs = (rows.select(canon.alias("req"), "activity_id", "region", "year_text", "record_id",
                         sender.alias("sender"))
                 .groupBy("req", "sender")
                 .agg(F.first("record_id").alias("record_id"),
                      F.first("activity_id", ignorenulls=True).alias("activity_id"),
                      F.first("region", ignorenulls=True).alias("region"),
                      F.first("year_text", ignorenulls=True).alias("year_text"),
                      F.count(F.lit(1)).alias("_n")))
    return pairs.groupBy("req").agg(
        F.first("activity_id", ignorenulls=True).alias("activity_id"),
        F.first("region", ignorenulls=True).alias("region"),
        F.first("year_text", ignorenulls=True).alias("year_text"),
        F.array_sort(F.collect_list("record_id")).alias("record_ids"),
        F.count(F.lit(1)).alias("_senders"),
        F.sum("_n").alias("requests"),
    ).filter(F.col("_senders") >= 2).select("activity_id", "region", "year_text", "record_ids",
                                            "requests")


# -- saved responses --------------------------------------------------------

def chosen_responses(estimate_responses: DataFrame) -> DataFrame:
    """Per (run_id, batch_no) the earliest successful response (status 200,
    non-null response) and the request it answered."""
    ok = estimate_responses.filter((F.col("status") == 200) & F.col("response").isNotNull())
    first = ok.groupBy("run_id", "batch_no").agg(
        F.min(F.struct("posted_at", "response", "request")).alias("_f"))
    return first.select("run_id", "batch_no", F.col("_f.posted_at").alias("posted_at"),
                        F.col("_f.response").alias("response"), F.col("_f.request").alias("request"))


def batch_status(estimate_responses: DataFrame) -> DataFrame:
    """Per (run_id, batch_no) in 1..max batch of the run: whether a
    successful response exists."""
    runs = estimate_responses.groupBy("run_id").agg(F.max("batch_no").alias("_max"))
    expected = runs.select("run_id", F.explode(F.sequence(F.lit(1), F.col("_max"))).alias("batch_no"))
    ok = chosen_responses(estimate_responses).select("run_id", "batch_no", F.lit(True).alias("ok"))
    return expected.join(ok, ["run_id", "batch_no"], "left").select(
        "run_id", "batch_no", F.coalesce("ok", F.lit(False)).alias("ok"))


def _require_batches(estimate_responses: DataFrame) -> DataFrame:
    msg = F.concat(F.lit("no successful response for run "), F.col("run_id").cast("string"),
                   F.lit(" batch "), F.col("batch_no").cast("string"))
    return batch_status(estimate_responses).filter(
        F.when(~F.col("ok"), F.raise_error(msg)).otherwise(F.lit(True)))


def response_items(estimate_responses: DataFrame) -> DataFrame:
    """Result items of every chosen response: run_id, batch_no, pos, posted_at, item VARIANT."""
    c = chosen_responses(estimate_responses)
    return c.select("run_id", "batch_no", "posted_at",
                    F.posexplode(F.try_variant_get(jf.parse_response("response"), "$.results",
                                                   "array<variant>")).alias("pos", "item"))


def estimate_landing_rows(estimate_responses: DataFrame, run_id: int, start_id: int) -> DataFrame:
    """One run's result items as estimate landing rows, numbered after
    ``start_id`` by (batch_no, position).  Fails when a batch of the run has
    no successful response."""
    run = estimate_responses.filter(F.col("run_id") == run_id)
    check = _require_batches(run).select("run_id", "batch_no")
    items = response_items(run).join(check, ["run_id", "batch_no"], "inner")
    rows = items.select("batch_no", "pos", F.col("posted_at").alias("fetched_at"),
                        jf.text(F.col("item"), "$.emission_factor.activity_id").alias("activity_id"),
                        F.to_json("item").alias("raw_data"))
    numbered = dense_ids(rows, "id", [F.col("pos")], [F.col("batch_no")], start_id, checkpoint=True)
    return numbered.select("id", "activity_id", "raw_data", "fetched_at")


def estimate_response_check(estimate_responses: DataFrame) -> DataFrame:
    """Per batch: items requested and returned, error items, positions whose
    activity differs from the request, and ok."""
    status = batch_status(estimate_responses)
    chosen = chosen_responses(estimate_responses)
    first_any = estimate_responses.groupBy("run_id", "batch_no").agg(
        F.min(F.struct("posted_at", "request")).alias("_a"))
    req_text = F.coalesce(F.col("c.request"), F.col("_a.request"))
    base = (status.alias("s")
            .join(chosen.alias("c"), ["run_id", "batch_no"], "left")
            .join(first_any, ["run_id", "batch_no"], "left")
            .select("run_id", "batch_no", "ok", req_text.alias("request"), F.col("c.response").alias("response")))
    req_arr = F.try_variant_get(jf.parse("request"), "$", "array<variant>")
    res_arr = F.try_variant_get(jf.parse("response"), "$.results", "array<variant>")
    arrays = base.select("run_id", "batch_no", "ok", req_arr.alias("req"), res_arr.alias("res"),
                         F.col("response").isNotNull().alias("has_response"))
    zipped = arrays.select(
        "run_id", "batch_no", "ok", "has_response",
        F.coalesce(F.size("req"), F.lit(0)).alias("requested"),
        F.when(F.col("has_response"), F.coalesce(F.size("res"), F.lit(0))).alias("returned"),
        F.aggregate(F.coalesce("res", F.array().cast("array<variant>")), F.lit(0),
                    lambda acc, it: acc + F.when(
                        jf.text(it, "$.emission_factor").isNull(), 1).otherwise(0)).alias("errors"),
        F.aggregate(
            F.arrays_zip(F.coalesce("req", F.array().cast("array<variant>")).alias("q"),
                         F.coalesce("res", F.array().cast("array<variant>")).alias("r")),
            F.lit(0),
            lambda acc, z: acc + F.when(
                z["q"].isNotNull() & z["r"].isNotNull()
                & jf.text(z["r"], "$.emission_factor").isNotNull()
                & ~jf.text(z["r"], "$.emission_factor.activity_id").eqNullSafe(
                    jf.text(z["q"], "$.emission_factor.activity_id")), 1).otherwise(0)
        ).alias("mismatched"))
    return zipped.select(
        "run_id", "batch_no", F.col("requested").cast("int"), F.col("returned").cast("int"),
        F.col("errors").cast("int"), F.col("mismatched").cast("int"),
        (F.col("ok") & (F.col("requested") == F.col("returned")) & (F.col("mismatched") == 0))
        .alias("ok"))
