"""Predicates and derived values over the coded labels of the extracts.

Labels are compared exactly: case and surrounding white space matter, and
sentinel codes such as ``NA`` or ``UNKNOWN`` are ordinary values, distinct
from NULL.  All expressions are built-in Spark expressions, so they run
inside whole-stage code generation and simple ones reach the Parquet scan
as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Driver licence classes that do not count as a valid licence.
INVALID_LICENCE_CLASSES = ("UNKNOWN", "UNLICENSED", "NA")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_valid_licence(c: str | Column = "DRVR_LIC_CLS_ID") -> Column:
    """True for a licence class that is present and not one of the invalid codes."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*INVALID_LICENCE_CLASSES)


def damage_level(c: str | Column) -> Column:
    """The first decimal digit of a damage-scale label, as an integer.

    ``DAMAGED 6 DISABLING`` gives 6 and ``DAMAGED 10`` gives 1.  A NULL label
    or one without a digit (``NA``, ``NO DAMAGE``) gives NULL, never an
    error, whatever the ANSI setting of the session.
    """
    digit = F.regexp_extract(_col(c), r"[0-9]", 0)
    return F.when(digit != "", digit.cast("int"))


def is_high_damage(threshold: int = 4) -> Column:
    """Either damage scale of a unit shows a level above ``threshold``.

    One true side suffices; a side without a level never qualifies.
    """
    return (damage_level("VEH_DMAG_SCL_1_ID") > threshold) | (damage_level("VEH_DMAG_SCL_2_ID") > threshold)


def mentions_speed(c: str | Column = "CHARGE") -> Column:
    """A charge text containing ``SPEED``, case-sensitive, anywhere in the text."""
    return _col(c).contains("SPEED")


def casualty_total(
    injuries: str | Column = "TOT_INJRY_CNT", deaths: str | Column = "DEATH_CNT"
) -> Column:
    """Injuries plus deaths; NULL when either is NULL."""
    return _col(injuries) + _col(deaths)


def is_killed_male() -> Column:
    return (F.col("PRSN_INJRY_SEV_ID") == "KILLED") & (F.col("PRSN_GNDR_ID") == "MALE")


def is_killed_driver() -> Column:
    return (F.col("PRSN_TYPE_ID") == "DRIVER") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")


def is_female(c: str | Column = "PRSN_GNDR_ID") -> Column:
    return _col(c) == "FEMALE"
