"""Emissions of metered energy use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def energy_footprint(readings: DataFrame, factors: DataFrame, sector: str = "Energy") -> DataFrame:
    """Each site's energy use and emissions by calendar month.

    ``readings`` has site, country_name, read_at, kwh and any further columns. Rows
    that are equal in every column were delivered twice and count once. Readings
    without a site, time or amount, and amounts that are negative, infinite or no
    number, are left out. ``factors`` holds kg CO2e per kWh as ``filled_factors``
    gives them. Where it has none, ``co2e_kg`` is null and ``basis`` 'none'."""
    amount = F.col("kwh")
    usable = readings.where(F.col("site").isNotNull() & F.col("read_at").isNotNull()
                            & (amount >= 0) & (amount < float("inf"))).distinct()
    months = (usable.groupBy("site", F.trunc(F.col("read_at").cast("date"), "month").alias("month"),
                             "country_name")
              .agg(F.count(F.lit(1)).alias("readings"), F.sum(amount).alias("kwh"))
              .withColumn("year", F.year("month")))
    known = factors.where((F.col("sector_name") == sector) & F.col("factor").isNotNull()).select(
        "country_name", "year", "factor", "basis")
    return months.join(known, ["country_name", "year"], "left").select(
        "site", "month", "country_name", "readings", "kwh",
        (F.col("kwh") * F.col("factor")).alias("co2e_kg"),
        F.coalesce("basis", F.lit("none")).alias("basis"))
