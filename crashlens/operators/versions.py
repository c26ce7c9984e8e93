"""Collapsing re-extracts and repeated deliveries to the current version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.schemas import UNIT_KEY


#: Numbers of the first and the last of several successive editions that hold a row.
FIRST_EDITION, LAST_EDITION = "FIRST_EDITION", "LAST_EDITION"


def latest_versions(
    df: DataFrame, key: Sequence[str] = tuple(UNIT_KEY), order: str = "EXTRACT_TS", editions: int | None = None
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows equal in key and ``order`` must be equal in every column (repeated
    deliveries), so the result is unique.  The choice is made by an
    aggregate over a struct whose first field is ``order`` rather than by a
    window: the aggregate combines map-side, so a key that is repeated
    very often is reduced in every task before the shuffle instead of
    landing whole in one task.

    With ``editions``, the rows that are the latest in any of so many
    successive editions are found in the same pass.  ``FIRST_EDITION`` of
    ``df`` numbers, from 0, the first edition that knows a row, and grows with
    ``order``; the result adds ``LAST_EDITION``, after which another row
    takes its place.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c != order and not (editions and c == FIRST_EDITION)]
    version = F.struct(F.col(order), *[F.col(c) for c in rest])
    columns = [F.col(f"_v.{c}").alias(c) for c in [order, *rest]]
    if editions is None:
        picked = df.groupBy(*key).agg(F.max(version).alias("_v"))
        return picked.select(*key, *columns).select(*df.columns)
    best = [F.max(F.when(F.col(FIRST_EDITION) == n, version)).alias(f"_v{n}") for n in range(editions)]
    held = []
    for n in range(editions):
        last = F.lit(editions - 1)
        for later in range(editions - 1, n, -1):
            last = F.when(F.col(f"_v{later}").isNotNull(), F.lit(later - 1)).otherwise(last)
        held.append(F.struct(F.lit(n).alias(FIRST_EDITION), last.alias(LAST_EDITION), F.col(f"_v{n}").alias("_v")))
    picked = df.groupBy(*key).agg(*best).select(*key, F.inline(F.array(*held))).where(F.col("_v").isNotNull())
    return picked.select(*key, FIRST_EDITION, LAST_EDITION, *columns).select(*df.columns, LAST_EDITION)
