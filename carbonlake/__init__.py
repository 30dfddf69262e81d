"""carbonlake: an emission-factor warehouse built on Spark DataFrames.

Raw JSON factor records and CO2e estimates land in append-only landing
tables; they are refined into typed, deduplicated silver tables, loaded into
a star schema with stable surrogate keys, and reported by country, sector
and year.  Every step is a DataFrame plan, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
