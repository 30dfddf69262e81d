"""What corrections, withdrawn sources and gaps mean for the reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake import jobs
from carbonlake.functions import json as jf
from carbonlake.model import EmissionsModel
from carbonlake.plans import reports, silver
from carbonlake.queries.loads import workspace
from carbonlake.session import written
from carbonlake.sources.landing import Landing
from carbonlake.warehouse import Warehouse

REPORT_KEYS = ["country_name", "sector_name", "year"]


def report_changes(before: DataFrame, after: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Two summaries side by side: for each country, sector and year the mean of
    group averages (null if missing) and the number of facts (0 if missing)."""
    sides = zip(names, (before, after))
    means = [s.groupBy(*REPORT_KEYS).agg(F.avg("avg_co2e").alias("avg"), F.sum("record_count").alias("n"))
             .withColumn("side", F.lit(name)) for name, s in sides]
    of = lambda column, name: F.max(F.when(F.col("side") == name, F.col(column)))
    return means[0].unionByName(means[1]).groupBy(*REPORT_KEYS).agg(
        *[of("avg", n).alias(f"avg_{n}") for n in names],
        *[F.coalesce(of("n", n), F.lit(0)).alias(f"facts_{n}") for n in names])


class RestatedModel(EmissionsModel):
    """The warehouse as if the latest accepted landing of each record counted."""

    def _latest(self, parsed: DataFrame, columns: list[str]) -> DataFrame:
        backwards = parsed.withColumn("landing_id", -F.col("landing_id"))
        return silver.winners(backwards, columns).select(*columns)

    @cached_property
    def silver_factors(self) -> DataFrame:
        return self._latest(self.parsed_factors, silver.FACTOR_COLUMNS)

    @cached_property
    def silver_estimates(self) -> DataFrame:
        return self._latest(self.parsed_estimates, silver.ESTIMATE_COLUMNS)


def report_restatement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reported averages beside those that upstream corrections would give."""
    reported = EmissionsModel.at(spark, landing_dir, materialize=True)
    restated = RestatedModel(reported.landing)
    restated.parsed_factors = reported.parsed_factors
    restated.parsed_estimates = reported.parsed_estimates
    return report_changes(reported.summary, restated.summary, ("reported", "restated")).select(
        *REPORT_KEYS, F.col("avg_reported").alias("reported_avg"),
        F.col("avg_restated").alias("restated_avg"), F.col("facts_reported").alias("reported_facts"),
        F.col("facts_restated").alias("restated_facts"))


# -- withdrawn sources -------------------------------------------------------

# Where the payloads of a landing table name their source.
NAMED_SOURCE = {
    "factor_raw": ("source: VARIANT", lambda v: v["source"]),
    "estimate_raw": ("emission_factor: STRUCT<source: VARIANT>", lambda v: v["emission_factor"]["source"]),
}


def without_source(rows: DataFrame, table: str, source: str) -> DataFrame:
    """The rows of a landing table whose payload doesn't name ``source``. Each row
    tells by itself whether it stays, so payloads are not shuffled."""
    schema, field = NAMED_SOURCE[table]
    read = jf.read_fields(rows, rows.columns, schema, lambda v: {"_source": jf.text(field(v), "$")})
    return read.where(~F.col("_source").eqNullSafe(F.lit(source))).drop("_source")


def withdraw_source(wh: Warehouse, landing: Landing, source: str) -> None:
    """Remove a data source from every layer of a loaded warehouse.

    Its rows leave both landing tables; silver and the fact are loaded again from
    the rest, so that another source's later landing can take a withdrawn one's
    place. Dimension members that are still in use keep their ids. Stopped at any
    point, the job can be run again."""
    for table in NAMED_SOURCE:
        rest = without_source(wh.table("landing", table), table, source)
        wh.append_frame("landing", table, written(rest, f"{table}-left"), overwrite=True)
    wh.truncate("silver")
    remaining = landing.with_tables(factor_raw=wh.table("landing", "factor_raw"),
                                    estimate_raw=wh.table("landing", "estimate_raw"))
    jobs.run_silver(wh, remaining)
    factors = wh.table("silver", "emission_factors")
    used = {"region_dim": wh.table("silver", "regions").select("region_code"),
            "sector_dim": factors.select(F.col("sector").alias("sector_name")).distinct(),
            "year_dim": factors.select("year").distinct()}
    for table, members in used.items():
        dimension = wh.table("gold", table)
        key = members.columns[0]
        kept = dimension.join(members.withColumnRenamed(key, "_used"),
                              F.col(key).eqNullSafe(F.col("_used")), "left_semi")
        wh.append_frame("gold", table, written(kept, f"{table}-left"), overwrite=True)
    no_facts = wh.spark.createDataFrame([], wh.schema("gold", "emission_factors_fact"))
    wh.append_frame("gold", "emission_factors_fact", no_facts, overwrite=True)
    jobs.run_gold(wh)


def source_withdrawal(spark: SparkSession, landing_dir: str, source: str = "GridWatch") -> DataFrame:
    """Reported averages before and after a source is removed from every layer."""
    wh = workspace(spark, "withdrawal")
    landing = Landing(spark, landing_dir)
    for table in ("factor_raw", "estimate_raw"):
        wh.append("landing", table, landing.table(table))
    jobs.run_silver(wh, landing)
    jobs.run_gold(wh)
    before = written(wh.view(), "report-before")
    withdraw_source(wh, landing, source)
    return report_changes(before, wh.view(), ("before", "after"))


# -- gaps --------------------------------------------------------------------

def proxy_factors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """An energy emission factor for every country, sector and year, with its basis."""
    m = EmissionsModel.at(spark, landing_dir, materialize=True)
    return filled_factors(m.star, m.landing.country_codes, m.silver_factors)


def filled_factors(star: DataFrame, country_codes: DataFrame, silver_factors: DataFrame) -> DataFrame:
    """kg CO2e per kWh for every country, sector and year.

    ``basis`` says what the mean is taken over: facts of the place, sector and
    year itself ('own'); of its nearest other year, the earlier of two
    ('other_year'); of all countries in that sector and year ('all_countries');
    or nothing ('none', with a null factor)."""
    usable = star.where("co2e_unit = 'kg' AND activity_unit = 'kWh'").withColumn(
        "x", reports.intensity()).where("x IS NOT NULL")
    mean = [F.avg("x").alias("factor"), F.count("x").alias("facts")]
    own = written(usable.groupBy(*REPORT_KEYS).agg(*mean), "own-factors")
    everywhere = usable.groupBy("sector_name", "year").agg(*mean)

    # The grid of dimension members: a few sectors and years for each country.
    sectors, years = ([r[0] for r in silver_factors.select(c).where(F.col(c).isNotNull()).distinct()
                       .collect()] for c in ("sector", "year"))
    every = lambda values, kind: F.explode(F.array(*map(F.lit, values)).cast(f"array<{kind}>"))
    grid = (country_codes.select(F.col("name").alias("country_name")).distinct()
            .withColumn("sector_name", every(sectors, "string")).withColumn("year", every(years, "int")))

    # 'own' is the nearest year at a distance of 0.
    near = own.select("country_name", "sector_name", F.col("year").alias("factor_year"), "factor", "facts")
    place = F.struct("factor", "factor_year", "facts")
    nearest = grid.join(near, ["country_name", "sector_name"]).groupBy(*REPORT_KEYS).agg(
        F.min_by(place, F.struct(F.abs(F.col("factor_year") - F.col("year")), "factor_year")).alias("near"))
    world = everywhere.select("sector_name", "year", F.struct(
        "factor", F.col("year").alias("factor_year"), "facts").alias("world"))
    found = F.coalesce("near", "world")
    basis = (F.when(F.col("near.factor_year") == F.col("year"), "own")
             .when(F.col("near").isNotNull(), "other_year")
             .when(F.col("world").isNotNull(), "all_countries").otherwise("none"))
    return (grid.join(nearest, REPORT_KEYS, "left").join(world, ["sector_name", "year"], "left")
            .select(*REPORT_KEYS, found["factor"].alias("factor"), basis.alias("basis"),
                    found["factor_year"].alias("factor_year"),
                    F.coalesce(found["facts"], F.lit(0)).alias("facts")))
