"""Insert-if-absent: the idempotent incremental load of every table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def absent_rows(incoming: DataFrame, stored: DataFrame, keys: str | Sequence[str],
                null_equal: bool = False) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored yet.

    A stored row always wins and is never updated.  With ``null_equal`` a
    NULL key matches a stored NULL key (so a NULL member is kept once);
    otherwise NULL keys never match and are always absent.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys]).distinct() if null_equal else \
        stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond = None
    for k in keys:
        c = incoming[k].eqNullSafe(s[f"_s_{k}"]) if null_equal else (incoming[k] == s[f"_s_{k}"])
        cond = c if cond is None else cond & c
    return incoming.join(s, on=cond, how="left_anti")
