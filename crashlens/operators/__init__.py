"""Relational building blocks reused by several analyses."""

from crashlens.operators.approx import estimated_distinct, estimated_distinct_per_group
from crashlens.operators.ranking import keep_values_in, positions, rank_top, rank_top_per_group
from crashlens.operators.skew import hot_keys, salted_key_join, with_match_flag
from crashlens.operators.versions import latest_versions

__all__ = [
    "estimated_distinct",
    "estimated_distinct_per_group",
    "hot_keys",
    "keep_values_in",
    "latest_versions",
    "positions",
    "rank_top",
    "rank_top_per_group",
    "salted_key_join",
    "with_match_flag",
]
