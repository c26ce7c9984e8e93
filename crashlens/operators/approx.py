"""Estimated distinct counts in one pass.

HyperLogLog sketches of a fixed size are merged instead of shuffling every
distinct value.  Their relative standard error is about 0.8% with the default
of 2**14 registers, so an error of 5% is six standard errors away.  A sketch
of few values holds the values' hashes themselves, which makes counts up to a
hundred exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the registers in a sketch.
LOG_REGISTERS = 14


def _estimate(columns: Sequence[str], log_registers: int) -> Column:
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    sketch = F.hll_sketch_agg(F.when(present, F.xxhash64(*columns)), F.lit(log_registers))
    return F.hll_sketch_estimate(sketch).cast("double")


def estimated_distinct_per_group(df: DataFrame, group: str, value: str, out: str, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """Per value of ``group`` (NULL a group), the estimated number of distinct non-NULL ``value``."""
    return df.groupBy(group).agg(_estimate([value], log_registers).alias(out))


def estimated_distinct(df: DataFrame, columns: Sequence[str], out: str, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """One row: the estimated number of distinct ``columns`` tuples without a NULL."""
    return df.agg(_estimate(list(columns), log_registers).alias(out))
