"""How records, estimates and reports change from landing to landing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlake.functions import json as jf
from carbonlake.functions.regions import with_country
from carbonlake.functions.time import utc_date
from carbonlake.model import EmissionsModel
from carbonlake.operators.versions import versions
from carbonlake.plans import reports, silver
from carbonlake.session import written
from carbonlake.sources import pages as pg
from carbonlake.sources.landing import Landing


def factor_change_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every accepted version of each factor record, written as its own table.
    Silver factors hold the first one."""
    m = EmissionsModel.at(spark, landing_dir)
    fields = [c for c in silver.FACTOR_COLUMNS if c != "id"]
    found = versions(silver.accepted(m.parsed_factors), "id", "landing_id", fields, ["fetched_at"])
    return written(found.select(
        "id", "version", "landing_id", F.col("next_order").alias("next_landing_id"), "fetched_at",
        F.col("next_order").isNull().alias("is_current"), "landings", *fields), "factor-history")


def landing_compaction(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Both landing tables written again without exact repeats of earlier rows;
    returns what each kept row stands for."""
    landing = Landing(spark, landing_dir)
    kept = [compacted(landing.table(name), promoted, name)[1].select(
        F.lit(name).alias("source_table"), "id", "copies", "last_fetched")
        for name, promoted in (("factor_raw", "sector"), ("estimate_raw", "activity_id"))]
    return kept[0].unionByName(kept[1])


def compacted(rows: DataFrame, promoted: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The stored compacted table, and (id, copies, last_fetched) of its rows.

    Repeats are found by a digest, so payloads don't go through the grouping."""
    kept = written(
        rows.groupBy(F.sha2("raw_data", 256).alias("digest"), promoted)
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"),
             F.max("fetched_at").alias("last_fetched"))
        .select("id", "copies", "last_fetched"), f"{name}-kept")
    return written(rows.join(kept.select("id"), "id", "left_semi").select(rows.columns),
                   f"{name}-compacted"), kept


def catalog_run_diff(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Records added, changed or withdrawn between each extraction run and the
    run before it, and whether silver holds them."""
    m = EmissionsModel.at(spark, landing_dir)
    pages = m.landing.factor_pages
    content = F.sha2(jf.canonical(F.to_variant_object(pg.own_fields(F.col("rec")))), 256)
    records = written(
        pg.scanned_records(pages)
        .select("run_id", jf.text(F.col("rec"), "$.id").alias("record_id"),
                F.struct("sector", "page", "pos").alias("at"),
                F.struct(jf.text(F.col("rec"), "$.sector").alias("sector"),
                         content.alias("content")).alias("record"))
        .where("record_id IS NOT NULL").groupBy("run_id", "record_id")
        .agg(F.min_by("record", "at").alias("record")), "run-records")
    runs = pages.select("run_id").distinct().select(      # one row for each run
        "run_id", F.lead("run_id").over(Window.orderBy("run_id")).alias("next_run"))
    before = (records.join(runs, "run_id").where("next_run IS NOT NULL")
              .select(F.col("next_run").alias("run_id"), "record_id", F.col("record").alias("old")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("record").isNull(), "withdrawn")
              .when(F.col("old.content") != F.col("record.content"), "changed"))
    stored = m.silver_factors.select(F.col("id").alias("record_id"), F.lit(True).alias("stored"))
    return (records.join(before, ["run_id", "record_id"], "full")
            .select("run_id", "record_id", change.alias("change"),
                    F.when(F.col("record").isNull(), F.col("old.sector"))
                    .otherwise(F.col("record.sector")).alias("sector"))
            .where("change IS NOT NULL").join(stored, "record_id", "left")
            .select("run_id", "record_id", "change", "sector",
                    F.coalesce("stored", F.lit(False)).alias("in_silver")))


def _month(ts: str) -> Column:
    """Months since the year 0 of a timestamp's UTC date."""
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def _winners_over_time(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The silver row of each record at every month's end: it holds from month
    ``since`` until before month ``until`` (null: still). A later month changes it
    only by a row with a lower landing id."""
    monthly = (silver.accepted(parsed)
               .groupBy("id", _month("fetched_at").alias("since"))
               .agg(F.min("landing_id").alias("landing_id"),
                    F.min_by(F.struct(*columns), "landing_id").alias("row")))
    by_month = Window.partitionBy("id").orderBy("since")    # at most a row for each month
    lowest = F.min("landing_id").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    return (monthly.withColumn("lowest", lowest)
            .where("lowest IS NULL OR landing_id < lowest")
            .select("id", "since", F.lead("since").over(by_month).alias("until"), "row.*"))


def monthly_report_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Average CO2e per country, sector and year as the report would have read
    at the end of every month with landings."""
    return report_history(EmissionsModel.at(spark, landing_dir, materialize=True))


def report_history(m: EmissionsModel) -> DataFrame:
    months = (m.parsed_factors.select(_month("fetched_at").alias("month"))
              .union(m.parsed_estimates.select(_month("fetched_at"))).distinct())
    months = written(months.select(                         # one row for each month
        "month", F.lag("month").over(Window.orderBy("month")).alias("previous")), "months")
    factors = written(_winners_over_time(m.parsed_factors, ["name", "sector", "year"]),
                      "factors-over-time")
    estimates = _winners_over_time(m.parsed_estimates, [
        "region", "year", "co2e", "co2e_unit", "activity_unit"])
    regions = with_country(
        m.parsed_factors.where("is_object AND region IS NOT NULL").groupBy("region")
        .agg(F.min(_month("fetched_at")).alias("seen")).withColumnRenamed("region", "region_code"),
        "region_code", m.landing.country_codes)

    def during(month: str, since: str, until: str) -> Column:
        return (F.col(month) >= F.col(since)) & (F.col(until).isNull() | (F.col(month) < F.col(until)))

    spans = factors.where("year IS NOT NULL").select("year", "since", "until").distinct()
    years = spans.join(F.broadcast(months), during("month", "since", "until")) \
        .select("year", "month").distinct()

    e, f, r = estimates.alias("e"), factors.alias("f"), regions.alias("r")
    facts = (e.join(f, F.col("e.id") == F.col("f.id"))
             .join(r, F.col("e.region") == F.col("r.region_code"))
             .where("f.sector IS NOT NULL AND e.year IS NOT NULL")
             .select("r.country_name", F.col("f.sector").alias("sector_name"), "e.year",
                     F.col("f.name").alias("emission_factor_name"), "e.co2e_unit", "e.activity_unit",
                     "e.co2e", F.greatest("e.since", "f.since", "r.seen").alias("since"),
                     F.least("e.until", "f.until").alias("until"))
             .where("until IS NULL OR since < until"))
    # Sums for each stretch of months come first, so that few rows repeat for every month.
    sums = facts.groupBy(*reports.SUMMARY_KEYS, "since", "until").agg(
        F.sum(F.floor("co2e")).alias("whole"), F.sum(F.col("co2e") - F.floor("co2e")).alias("rest"),
        F.count("co2e").alias("n"), F.count("*").alias("facts"))
    view = (sums.join(F.broadcast(months), during("month", "since", "until"))
            .join(years, ["year", "month"])
            .groupBy("month", "previous", *reports.SUMMARY_KEYS)
            .agg(((F.sum("whole").cast("double") + F.sum("rest").cast("double"))
                  / F.nullif(F.sum("n"), F.lit(0))).alias("avg_co2e"), F.sum("facts").alias("facts")))
    keys = ["country_name", "sector_name", "year"]
    report = view.groupBy("month", "previous", *keys).agg(
        F.avg("avg_co2e").alias("avg_co2e"), F.sum("facts").alias("facts"))
    by_month = Window.partitionBy(*keys).orderBy("month")
    return report.select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
        .alias("month"), *keys, "avg_co2e", "facts",
        F.when(F.lag("month").over(by_month) == F.col("previous"), F.lag("avg_co2e").over(by_month))
        .alias("previous_avg_co2e"))
