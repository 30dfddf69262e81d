"""Saved search responses: page lookup, result flattening and the paginated scan.

The search client reads a sector page by page and stops, after adding a
page's results, when the records collected reach the cap, reach the page's
``total_results`` (absent counts as 0), or the page was empty.  Here the
saved responses replay that walk as a DataFrame plan: a small index holds the
size and total of every page, per (run, sector) a running sum of sizes finds
the stop page, and only the bodies of pages up to it are read into records.  Pages of one sector are few (the cap bounds them),
so windows partitioned by (run, sector) stay small; records are never
grouped.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.functions import json as jf
from carbonlake.operators.surrogate import dense_ids
from carbonlake.session import written
from carbonlake.sources import saved

# Largest number of records the search client collects per sector.
RECORD_CAP = 9_999_999

PAGE_KEY = ["run_id", "sector", "page"]


class MissingResponseError(PySparkException, RuntimeError):
    """A page or batch the client needed has no successful saved response."""


def page_index(pages: DataFrame) -> DataFrame:
    """Per (run_id, sector, page) the place of the earliest successful (status
    200) response that can be read, with its size ``n`` and ``total_results``
    (NULL when absent). ``pages`` come from ``saved.placed``.

    A response that is cut off or no JSON is no success: the page counts as
    missing, unless it was saved again."""
    ok = pages.filter((F.col("status") == 200) & (F.col("page") >= 1))
    read = jf.parse_once(ok, [*PAGE_KEY, "fetched_at", *saved.PLACE], lambda v: {
        "readable": v.isNotNull(),
        "n": F.greatest(F.size(F.try_variant_get(v, "$.results", "array<variant>")), F.lit(0)),
        "total_results": F.try_variant_get(v, "$.total_results", "bigint"),
        "digest": F.sha2("body", 256)}, text_col="body")
    return saved.first_saved(read.filter("readable"), PAGE_KEY, "fetched_at", "digest",
                             ["n", "total_results"])


def scan_plan(factor_pages: DataFrame, cap: int = RECORD_CAP,
              index: DataFrame | None = None) -> DataFrame:
    """One row per (run_id, sector) with the scan outcome, from the page index.

    Columns: run_id, sector, stop_page (NULL when the walk needs a page that
    has no successful response), first_gap (first page without one),
    records, stop_reason, total_missing, failed_calls, repeated_saves.
    """
    pages = page_index(saved.placed(factor_pages)) if index is None else index
    w = Window.partitionBy("run_id", "sector").orderBy("page")
    walk = pages.select(
        "run_id", "sector", "page", "n", "total_results",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.row_number().over(w).alias("rn"))
    walk = walk.withColumn("contiguous", F.col("page") == F.col("rn"))
    stops = walk.filter(F.col("contiguous") & (
        (F.col("cum") >= cap) | (F.col("cum") >= F.coalesce("total_results", F.lit(0)))
        | (F.col("n") == 0)))
    first_stop = stops.groupBy("run_id", "sector").agg(
        F.min(F.struct("page", "cum", "n", "total_results")).alias("s"))
    gaps = walk.groupBy("run_id", "sector").agg(
        F.coalesce(F.min(F.when(~F.col("contiguous"), F.col("rn"))), F.max("rn") + 1).alias("first_gap"))
    calls = factor_pages.groupBy("run_id", "sector").agg(
        F.count_if(F.col("status") != 200).alias("failed_calls"),
        (F.count_if(F.col("status") == 200)
         - F.count_distinct(F.when(F.col("status") == 200, F.col("page")))).alias("repeated_saves"))
    plan = (calls.join(gaps, ["run_id", "sector"], "left")
                 .join(first_stop, ["run_id", "sector"], "left"))
    stop_page = F.when(F.col("s.page").isNotNull()
                       & (F.col("s.page") < F.coalesce("first_gap", F.lit(1))), F.col("s.page"))
    return plan.select(
        "run_id", "sector",
        stop_page.alias("stop_page"),
        F.coalesce("first_gap", F.lit(1)).alias("first_gap"),
        F.col("s.cum").cast("bigint").alias("records"),
        F.when(F.col("s.cum") >= cap, "cap")
         .when(F.col("s.cum") >= F.coalesce(F.col("s.total_results"), F.lit(0)), "total")
         .otherwise("empty_page").alias("stop_reason"),
        F.col("s.total_results").isNull().alias("total_missing"),
        "failed_calls", "repeated_saves")


def _require_complete(plan: DataFrame) -> DataFrame:
    """``plan``, computed once; fails when a needed page has no response."""
    plan = written(plan, "scan-plan")
    gap = plan.filter(F.col("stop_page").isNull()).orderBy("run_id", "sector").head(1)
    if gap:
        raise MissingResponseError("no successful response for run {run_id} sector {sector} page "
                                   "{first_gap}".format(**gap[0].asDict()))
    return plan


def _records(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """The records of chosen pages: the columns of ``chosen``, pos, rec VARIANT."""
    keep = [c for c in chosen.columns if c not in saved.PLACE]
    read = saved.bodies(pages, chosen, ["body"]).select(*keep, jf.parse("body").alias("_v"))
    return read.select(*keep, F.posexplode(F.try_variant_get("_v", "$.results", "array<variant>"))
                       .alias("pos", "rec"))


def scanned_records(factor_pages: DataFrame, cap: int = RECORD_CAP) -> DataFrame:
    """Records the client collects: (run_id, sector, page, pos, fetched_at, rec VARIANT).
    Fails when a needed page has no successful response."""
    pages = saved.placed(factor_pages)
    index = written(page_index(pages), "page-index")
    plan = _require_complete(scan_plan(factor_pages, cap, index)).select("run_id", "sector",
                                                                         "stop_page")
    needed = index.join(plan, ["run_id", "sector"]).filter(F.col("page") <= F.col("stop_page")).select(
        *PAGE_KEY, "fetched_at", *saved.PLACE)
    return _records(pages, needed).select("run_id", "sector", "page", F.col("pos").cast("int"),
                                          "fetched_at", "rec")


def paginated_scan(factor_pages: DataFrame, cap: int = RECORD_CAP) -> DataFrame:
    return scanned_records(factor_pages, cap).select(
        "run_id", "sector", "page", "pos", F.to_json("rec").alias("record"))


def ingest_run_summary(factor_pages: DataFrame, cap: int = RECORD_CAP) -> DataFrame:
    """Per (run, sector): pages read, records, failed calls, repeated saves
    and why the scan stopped.  Fails when a needed page has no response."""
    return _require_complete(scan_plan(factor_pages, cap)).select(
        "run_id", "sector", F.col("stop_page").cast("int").alias("pages_read"), "records",
        "failed_calls", "repeated_saves", "stop_reason", "total_missing")


def factor_page_lookup(factor_pages: DataFrame, run_id: int, sector: str, page: int) -> DataFrame:
    """Records of one saved page: pos, record, total_results."""
    pages = saved.placed(factor_pages.filter(
        (F.col("run_id") == run_id) & (F.col("sector") == sector) & (F.col("page") == page)))
    return _records(pages, page_index(pages)).select(
        F.col("pos").cast("int"), F.to_json("rec").alias("record"), "total_results")


def flatten_results(factor_pages: DataFrame) -> DataFrame:
    """Every record of every distinct successful saved page, no stop rules."""
    pages = saved.placed(factor_pages.filter(F.col("status") == 200))
    distinct = (pages.groupBy(*PAGE_KEY, F.sha2("body", 256).alias("digest"))
                .agg(F.min(F.struct(*saved.PLACE)).alias("_p")).select(*PAGE_KEY, "_p.*"))
    return _records(pages, distinct).select(
        "run_id", "sector", "page", F.col("pos").cast("int"), F.to_json("rec").alias("record"),
        jf.text(F.col("rec"), "$.id").alias("record_id"))


def own_fields(rec: Column) -> Column:
    """MAP<STRING, VARIANT> of a record without ``_sector``, which only tells
    what was searched for."""
    return F.map_filter(F.try_variant_get(rec, "$", "map<string,variant>"),
                        lambda k, _: k != "_sector")


def tag_sector(rec: Column, sector: Column) -> Column:
    """The record as a JSON object with ``_sector`` set to ``sector``."""
    tagged = F.map_concat(own_fields(rec), F.create_map(F.lit("_sector"), sector.cast("variant")))
    return F.to_json(F.to_variant_object(tagged))


def sector_fanout(factor_pages: DataFrame, run_id: int, cap: int = RECORD_CAP) -> DataFrame:
    """Every requested sector of a run scanned and concatenated, each record
    tagged with the requested sector."""
    recs = scanned_records(factor_pages.filter(F.col("run_id") == run_id), cap)
    return recs.select(
        F.col("sector").alias("requested_sector"), "page", "pos",
        jf.text(F.col("rec"), "$.sector").alias("record_sector"),
        tag_sector(F.col("rec"), F.col("sector")).alias("tagged"))


def factor_landing_rows(factor_pages: DataFrame, run_id: int, start_id: int,
                        cap: int = RECORD_CAP) -> DataFrame:
    """One run's records as factor landing rows, numbered after ``start_id``
    in arrival order (sector, page, position).  Buckets are single pages, so
    each numbering task holds at most one page of records."""
    recs = scanned_records(factor_pages.filter(F.col("run_id") == run_id), cap)
    rows = recs.select("sector", "page", "pos", "fetched_at",
                       jf.text(F.col("rec"), "$.sector").alias("record_sector"),
                       tag_sector(F.col("rec"), F.col("sector")).alias("raw_data"))
    numbered = dense_ids(rows, "id", [F.col("pos")], [F.col("sector"), F.col("page")], start_id,
                         checkpoint=True)
    return numbered.select("id", F.col("record_sector").alias("sector"), "raw_data", "fetched_at")
