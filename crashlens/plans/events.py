"""Crashes that were reported more than once under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.operators.versions import latest_versions
from crashlens.plans.outcomes import UNLINKED_CRASH
from crashlens.schemas import UNIT_KEY


def repeated_reports(units: DataFrame, hours: int = 24) -> DataFrame:
    """Crashes that share an event with others: ``CRASH_ID``, ``EVENT_ID`` and the event's number of ``REPORTS``.

    Two crashes are one event if the same vehicle, by its 17-character VIN,
    was in both within ``hours``, or if others link them.  ``EVENT_ID`` is
    the event's greatest crash id.  Reports without a crash, VIN or time
    link nothing.

    Time is cut into periods of ``hours``.  All reports of a vehicle in one
    period belong together, and of two neighbouring periods only the last
    and the first report are compared, so no pairs are built.
    """
    span = hours * 3_600_000_000
    current = latest_versions(units.select(*UNIT_KEY, "EXTRACT_TS", "VIN", "CRASH_TS"))
    seen = current.where((F.col("CRASH_ID") != UNLINKED_CRASH) & (F.length("VIN") == 17) & F.col("CRASH_TS").isNotNull())
    seen = seen.select("CRASH_ID", "VIN", F.unix_micros("CRASH_TS").alias("at")).withColumn("period", F.floor(F.col("at") / span))
    periods = seen.groupBy("VIN", "period").agg(F.min("CRASH_ID").alias("one"), F.min("at").alias("first"), F.max("at").alias("last"))
    within = seen.join(periods.select("VIN", "period", "one"), ["VIN", "period"]).select(F.col("CRASH_ID").alias("a"), F.col("one").alias("b"))
    later = periods.select("VIN", (F.col("period") - 1).alias("period"), F.col("one").alias("b"), F.col("first").alias("next"))
    across = periods.join(later, ["VIN", "period"]).where(F.col("next") - F.col("last") <= span).select(F.col("one").alias("a"), "b")

    members = connected_components(within.unionByName(across))
    events = members.groupBy("component").agg(F.max("node").alias("EVENT_ID"), F.count("*").alias("REPORTS"))
    return members.join(events, "component").select(F.col("node").alias("CRASH_ID"), "EVENT_ID", "REPORTS")
