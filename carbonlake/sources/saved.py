"""Saved service responses, found by their place in storage.

Which responses a job needs is decided on a small index: one short row for each
saved response, with its place (file and row) and what the decision takes. Only
then are the chosen bodies read. Bodies never pass through an aggregation, and
of identical saves exactly one is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlake.session import written

PLACE = ["_file", "_row"]


def placed(responses: DataFrame) -> DataFrame:
    """``responses`` with the place of each row. Rows that don't come straight
    from files have none, so they are written to the shared folder first."""
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        return responses.select("*", *place)
    except AnalysisException:
        return written(responses, "responses").select("*", *place)


def first_saved(index: DataFrame, keys: list[str], time_col: str, digest_col: str,
                values: list[str]) -> DataFrame:
    """The earliest row of ``index`` for each key. Of different responses saved at
    the same time the one with the smaller digest counts."""
    order = [time_col, digest_col, *PLACE]
    first = index.groupBy(*keys).agg(F.min_by(F.struct(*order, *values), F.struct(*order)).alias("_f"))
    return first.select(*keys, "_f.*").drop(digest_col)


def bodies(responses: DataFrame, chosen: DataFrame, body_cols: list[str]) -> DataFrame:
    """``chosen`` rows of an index with the columns ``body_cols`` of their responses."""
    return responses.select(*PLACE, *body_cols).join(chosen, PLACE).drop(*PLACE)
