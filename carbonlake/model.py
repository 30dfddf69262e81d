"""The whole warehouse as lazy DataFrames over one landing folder.

``EmissionsModel`` builds silver, gold and the summary view on demand from
the landing tables, as a load from empty would leave them.  Nothing is
written; each property is a DataFrame plan that Spark optimises as a whole
(filters on report keys reach below the aggregation, unused columns are
pruned from the Parquet scan).  The write path with stored tables and
insert-if-absent loads lives in ``carbonlake.warehouse`` and
``carbonlake.jobs``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE
from carbonlake.plans import gold, reports, silver
from carbonlake.session import written
from carbonlake.sources.landing import Landing


class EmissionsModel:
    """Lazy silver, gold and summary over one landing folder.

    With ``materialize`` the typed parse of each landing table is written
    once as Parquet to the shared folder the first time it is needed.  Plans
    with several consumers (dimensions, fact, joins) then read only the
    columns and rows they use instead of parsing every payload again, and a
    lost executor recomputes from typed rows.
    """

    def __init__(self, landing: Landing, system_code: str = DEFAULT_SYSTEM_CODE,
                 materialize: bool = False):
        self.landing = landing
        self.system_code = system_code
        self.materialize = materialize

    @classmethod
    def at(cls, spark: SparkSession, landing_dir: str, system_code: str = DEFAULT_SYSTEM_CODE,
           materialize: bool = False):
        return cls(Landing(spark, landing_dir), system_code, materialize)

    def _keep(self, df: DataFrame) -> DataFrame:
        return written(df, "typed-landing") if self.materialize else df

    @property
    def spark(self) -> SparkSession:
        return self.landing.spark

    # silver
    @cached_property
    def parsed_factors(self) -> DataFrame:
        return self._keep(silver.parse_factors(self.landing.factor_raw))

    @cached_property
    def parsed_estimates(self) -> DataFrame:
        return self._keep(silver.parse_estimates(self.landing.estimate_raw))

    @cached_property
    def silver_factors(self) -> DataFrame:
        return silver.winners(self.parsed_factors, silver.FACTOR_COLUMNS).select(*silver.FACTOR_COLUMNS)

    @cached_property
    def silver_estimates(self) -> DataFrame:
        return silver.winners(self.parsed_estimates, silver.ESTIMATE_COLUMNS).select(
            *silver.ESTIMATE_COLUMNS)

    @cached_property
    def silver_regions(self) -> DataFrame:
        return silver.regions_from_parsed(self.parsed_factors, self.landing.country_codes)

    # gold
    @cached_property
    def region_dim(self) -> DataFrame:
        return gold.region_dim(self.silver_regions, self.system_code)

    @cached_property
    def sector_dim(self) -> DataFrame:
        return gold.sector_dim(self.silver_factors, self.system_code)

    @cached_property
    def year_dim(self) -> DataFrame:
        return gold.year_dim(self.silver_factors, self.system_code)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.emissions_fact(self.silver_estimates, self.silver_factors, self.region_dim,
                                   self.sector_dim, self.year_dim, self.system_code)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows before surrogate numbering (enough for reporting)."""
        return gold.fact_rows(self.silver_estimates, self.silver_factors, self.region_dim,
                              self.sector_dim, self.year_dim, self.system_code)

    @cached_property
    def star(self) -> DataFrame:
        """One row per estimate that reaches the fact, with its dimension
        attributes.  Every sector of a silver factor is a member of its
        dimension, so no join is needed for it, nor are any ids."""
        joined = gold.estimate_factor_join(self.silver_estimates, self.silver_factors)
        regions = gold.region_members(self.silver_regions).select(
            F.col("region_code").alias("region"), "country_name")
        years = gold.year_members(self.silver_factors).select("year")
        return (joined.where(F.col("sector").isNotNull())
                .join(regions, "region").join(years, "year")
                .select("id", "activity_id", "country_name", F.col("region").alias("region_code"),
                        F.col("sector").alias("sector_name"), "year",
                        F.col("factor_name").alias("emission_factor_name"), "co2e", "co2e_unit",
                        "activity_value", "activity_unit"))

    # reports
    @cached_property
    def summary(self) -> DataFrame:
        return reports.co2e_summary(self.star)
