"""Joins on keys of which a few may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in so many rows, so there are fewer such keys.
FREQUENT = 1000


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, count: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``lookup``, which has each ``key`` once and in ``count`` how many of the rows hold it.

    Rows with a frequent key find it in a broadcast of at most ``FREQUENT``
    rows and stay where they are; the others meet in a join without hot keys.
    ``how`` is ``inner`` or ``left``.  Both inputs are read more than once.
    """
    total = lookup.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    often = F.col(count) * FREQUENT > total
    frequent = F.broadcast(lookup.where(often).drop(count))
    others = rows.join(frequent.select(key), key, "left_anti").join(lookup.where(~often).drop(count), key, how)
    return rows.join(frequent, key).unionByName(others)
