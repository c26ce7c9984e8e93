"""Estimated counts that trade exactness for speed on large tables; counts up to a hundred are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.operators import estimated_distinct, estimated_distinct_per_group
from crashlens.plans.analyses import charged_motorcycle_keys, licensed_hit_and_run_keys
from crashlens.schemas import UNIT_KEY


def approx_crashes_per_state(units: DataFrame) -> DataFrame:
    """Estimated distinct crashes per plate state; every state appears exactly once."""
    rows = units.select("VEH_LIC_STATE_ID", "CRASH_ID")
    return estimated_distinct_per_group(rows, "VEH_LIC_STATE_ID", "CRASH_ID", "ESTIMATED_CRASHES")


def approx_hit_and_run_units(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Estimated number of hit-and-run units with a validly licensed person."""
    keys = licensed_hit_and_run_keys(units, persons)
    return estimated_distinct(keys, UNIT_KEY, "ESTIMATED_UNITS")


def approx_charged_motorcycles(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Estimated number of distinct motorcycle units with at least one charge."""
    keys = charged_motorcycle_keys(units, charges)
    return estimated_distinct(keys, UNIT_KEY, "ESTIMATED_UNITS")


__all__ = ["approx_charged_motorcycles", "approx_crashes_per_state", "approx_hit_and_run_units"]
