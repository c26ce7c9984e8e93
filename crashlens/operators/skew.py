"""Joins with a set of keys that split hot keys of the streamed side.

When one key holds a large share of the streamed table (a catch-all crash
id, say), a plain hash join sends all of its rows to one task.  Here the rows
of the ``salts`` most frequent keys, and rows with a NULL in the key, are
spread over ``salts`` tasks each, and only those keys are replicated on the
lookup side.  Any other key holds less than one row in ``salts``.

A frequency sketch finds the keys in one pass without a shuffle.  Its answer
has at most ``salts`` rows, which is why it may be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT, _HOT, _KEY, _FOUND = "_salt", "_hot", "_key", "_found"

#: Keys the sketch follows for each key it returns.
_TRACKED = 100


def hot_keys(df: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """Hashes of the ``most`` most frequent ``keys`` of ``df``."""
    top = F.expr(f"approx_top_k({_KEY}, {most}, {most * _TRACKED})")
    found = df.select(F.xxhash64(*keys).alias(_KEY)).agg(top.alias("top"))
    return found.select(F.explode("top").alias("x")).select(F.col("x.item").alias(_KEY), F.lit(True).alias(_HOT))


def _salted(left: DataFrame, right: DataFrame, keys: list[str], salts: int, counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    hot = F.broadcast(hot_keys(left if counted is None else counted, keys, salts))  # at most ``salts`` rows
    spread = F.col(_HOT)
    for key in keys:
        spread = spread | F.col(key).isNull()
    # A hash of the row, so that a task that runs again deals its rows alike.
    salt = F.when(spread, F.pmod(F.xxhash64(*left.columns), F.lit(salts)).cast("int")).otherwise(F.lit(0))
    salted_left = left.withColumn(_KEY, F.xxhash64(*keys)).join(hot, _KEY, "left").withColumn(_SALT, salt).drop(_HOT, _KEY)
    every = F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.select(*keys).distinct().withColumn(_KEY, F.xxhash64(*keys)).join(hot, _KEY, "left")
    return salted_left, salted_right.select(*keys, F.explode(every).alias(_SALT))


def salted_key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, salts: int = 64) -> DataFrame:
    """``left`` semi or anti joined with the distinct ``keys`` of ``right``.

    ``how`` is ``left_semi`` or ``left_anti``; NULL keys never match, as in a
    plain equi-join.  The result has exactly the rows and columns of
    ``left`` that the plain join would return.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"how must be left_semi or left_anti, not {how!r}")
    keys = list(keys)
    salted_left, salted_right = _salted(left, right, keys, salts)
    return salted_left.join(salted_right, [*keys, _SALT], how).select(*left.columns)


def with_match_flag(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag: str, salts: int = 64, counted: DataFrame | None = None
) -> DataFrame:
    """``left`` with a boolean column ``flag``: whether ``right`` has a row with equal ``keys``.

    The frequent keys are those of ``counted``, by default ``left`` itself;
    name the table that ``left`` was derived from to avoid deriving it twice.
    """
    keys = list(keys)
    salted_left, salted_right = _salted(left, right, keys, salts, counted)
    joined = salted_left.join(salted_right.withColumn(_FOUND, F.lit(True)), [*keys, _SALT], "left")
    return joined.select(*left.columns, F.coalesce(_FOUND, F.lit(False)).alias(flag))
