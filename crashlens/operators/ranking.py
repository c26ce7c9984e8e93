"""Rank cut-offs, positions and membership in a computed list.

Ranks are SQL ``RANK`` by descending measure: ties share a rank and leave a
gap, so a "top 5" may hold more than five rows.  Positions are
``ROW_NUMBER`` over a total order and never tie.

The global rankings are only ever applied to aggregated tables (one row
per make, state, ZIP ...).  Spark plans a filtered rank as a
``WindowGroupLimit`` on both sides of the single-partition exchange, so
each task forwards only its own top rows however many groups there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top(df: DataFrame, measure: str, n: int, rank_name: str = "RANK") -> DataFrame:
    """Rows whose rank by descending ``measure`` is at most ``n``, with the rank."""
    w = Window.orderBy(F.col(measure).desc())
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= n)


def rank_top_per_group(
    df: DataFrame, group: Sequence[str], measure: str, n: int = 1, rank_name: str = "RANK"
) -> DataFrame:
    """Rows ranked at most ``n`` by descending ``measure`` within each group.

    NULL is a group of its own.  The window is partitioned by the group, so
    the work is spread over the groups.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= n)


def positions(
    df: DataFrame,
    order: Sequence[Column],
    first: int,
    last: int,
    position_name: str = "POSITION",
) -> DataFrame:
    """Rows at positions ``first`` to ``last`` (1-based) of a total order."""
    w = Window.orderBy(*order)
    pos = F.row_number().over(w)
    return df.withColumn(position_name, pos).where(
        (F.col(position_name) >= first) & (F.col(position_name) <= last)
    )


def keep_values_in(df: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals one of the values in ``values``.

    This is the lazy form of ``column IN (<computed list>)``: a left semi
    join, so the list never travels through the Spark driver.  NULL never
    matches.  When the list is small at run time, adaptive execution turns
    the join into a broadcast join after checking its size against
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise it stays a
    sort-merge join.
    """
    return df.join(values.select(column).where(F.col(column).isNotNull()), column, "left_semi")
