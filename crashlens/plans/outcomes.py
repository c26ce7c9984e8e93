"""Casualty outcomes: alcohol, contributing factors, months, collisions, reconciliation.

Most of these count over current unit records: the latest version of each
unit, exact repeats once.  Labels compare exactly and NULL is a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.time import utc_day
from crashlens.operators import latest_versions
from crashlens.schemas import UNIT_KEY

#: Gathers the reports that are not linked to a crash.
UNLINKED_CRASH = 99999999


def _current(units: DataFrame, *columns: str) -> DataFrame:
    """The latest version of each unit, with its key and ``columns`` only."""
    return latest_versions(units.select(*UNIT_KEY, "EXTRACT_TS", *columns)).drop("EXTRACT_TS")


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def bac_over_limit_by_licence_state(persons: DataFrame, limit: float = 0.08) -> DataFrame:
    """Drivers at or above a blood alcohol limit, per driver licence state.

    ``KILLED`` counts everybody killed in these drivers' crashes.  A crash
    with such drivers from two states counts fully for both.  Each unit
    number of the unlinked reports is a crash of its own.
    """
    own_unit = F.coalesce(F.col("UNIT_NBR").cast("string"), F.lit(""))
    part = F.when(F.col("CRASH_ID") == UNLINKED_CRASH, own_unit).otherwise(F.lit(""))
    people = persons.withColumn("part", part)
    result = F.col("PRSN_BAC_TEST_RSLT")
    drivers = (
        people.where((F.col("PRSN_TYPE_ID") == "DRIVER") & (result >= limit) & ~F.isnan(result))
        .select("DRVR_LIC_STATE_ID", "part", *UNIT_KEY, "PRSN_NBR")
        .distinct()
        .groupBy("DRVR_LIC_STATE_ID", "CRASH_ID", "part")
        .agg(F.count(F.lit(1)).alias("drivers"))
    )
    killed = (
        people.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
        .select("part", *UNIT_KEY, "PRSN_NBR")
        .distinct()
        .groupBy("CRASH_ID", "part")
        .agg(F.count(F.lit(1)).alias("killed"))
    )
    return drivers.join(killed, ["CRASH_ID", "part"], "left").groupBy("DRVR_LIC_STATE_ID").agg(
        F.sum("drivers").alias("DRIVERS"), F.count(F.lit(1)).alias("CRASHES"), _total("killed").alias("KILLED")
    )


BAC_OVER_LIMIT_BY_LICENCE_STATE_SQL = """
WITH p AS (
  SELECT *, CASE WHEN CRASH_ID = 99999999 THEN coalesce(CAST(UNIT_NBR AS VARCHAR), '') ELSE '' END AS part
  FROM primary_person),
d AS (SELECT * FROM p WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_BAC_TEST_RSLT >= 0.08 AND NOT isnan(PRSN_BAC_TEST_RSLT)),
k AS (SELECT DISTINCT CRASH_ID, part, UNIT_NBR, PRSN_NBR FROM p WHERE PRSN_INJRY_SEV_ID = 'KILLED')
SELECT d.DRVR_LIC_STATE_ID,
       CAST(count(DISTINCT struct_pack(a := d.CRASH_ID, b := d.UNIT_NBR, c := d.PRSN_NBR)) AS BIGINT) AS DRIVERS,
       CAST(count(DISTINCT struct_pack(a := d.CRASH_ID, b := d.part)) AS BIGINT) AS CRASHES,
       CAST(count(DISTINCT CASE WHEN k.CRASH_ID IS NOT NULL
                           THEN struct_pack(a := k.CRASH_ID, b := k.UNIT_NBR, c := k.PRSN_NBR) END) AS BIGINT) AS KILLED
FROM d LEFT JOIN k ON d.CRASH_ID = k.CRASH_ID AND d.part = k.part
GROUP BY d.DRVR_LIC_STATE_ID
"""


def contributing_factor_casualties(units: DataFrame) -> DataFrame:
    """Injuries and deaths per primary contributing factor, ranked by their sum with ties."""
    per_factor = _current(units, "CONTRIB_FACTR_1_ID", "TOT_INJRY_CNT", "DEATH_CNT").groupBy("CONTRIB_FACTR_1_ID").agg(
        _total("TOT_INJRY_CNT").alias("INJURIES"), _total("DEATH_CNT").alias("DEATHS")
    )
    by_casualties = Window.orderBy((F.col("INJURIES") + F.col("DEATHS")).desc())  # one row for each label
    return per_factor.select(F.rank().over(by_casualties).alias("RANK"), "CONTRIB_FACTR_1_ID", "INJURIES", "DEATHS")


_LATEST_CTE = """latest AS (
  SELECT DISTINCT u.* FROM units u
  JOIN (SELECT CRASH_ID, UNIT_NBR, max(EXTRACT_TS) AS m FROM units GROUP BY CRASH_ID, UNIT_NBR) l
    ON u.CRASH_ID = l.CRASH_ID AND u.UNIT_NBR = l.UNIT_NBR AND u.EXTRACT_TS = l.m)"""

CONTRIBUTING_FACTOR_CASUALTIES_SQL = f"""
WITH {_LATEST_CTE},
f AS (SELECT CONTRIB_FACTR_1_ID, coalesce(sum(TOT_INJRY_CNT), 0) AS i, coalesce(sum(DEATH_CNT), 0) AS d
      FROM latest GROUP BY CONTRIB_FACTR_1_ID)
SELECT CAST(rank() OVER (ORDER BY i + d DESC) AS INTEGER) AS RANK, CONTRIB_FACTR_1_ID,
       CAST(i AS BIGINT) AS INJURIES, CAST(d AS BIGINT) AS DEATHS
FROM f
"""


def monthly_casualty_trend(units: DataFrame) -> DataFrame:
    """Crashes, injuries and deaths of each UTC month, beside the year before.

    Months without a crash between the first and the last are listed with
    zeros.  ``DEATHS_YEAR_BEFORE`` and ``DEATHS_12_MONTHS`` are NULL where
    they would need months before the first.  Units without a crash time are
    left out.
    """
    per_month = (
        _current(units, "CRASH_TS", "TOT_INJRY_CNT", "DEATH_CNT")
        .where(F.col("CRASH_TS").isNotNull())
        .groupBy(F.trunc(utc_day("CRASH_TS"), "month").alias("month"), "CRASH_ID")
        .agg(F.sum("TOT_INJRY_CNT").alias("injuries"), F.sum("DEATH_CNT").alias("deaths"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("CRASHES"), _total("injuries").alias("INJURIES"), _total("deaths").alias("DEATHS"))
    )
    figures = ["CRASHES", "INJURIES", "DEATHS"]
    calendar = per_month.groupBy().agg(  # one entry for each month
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*figures)))).alias("known"),
        F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months"),
    )
    months = calendar.select(F.explode("months").alias("CRASH_MONTH"), "known").select(
        "CRASH_MONTH", F.element_at("known", F.col("CRASH_MONTH")).alias("found")
    )
    months = months.select("CRASH_MONTH", *(F.coalesce(f"found.{c}", F.lit(0)).cast("bigint").alias(c) for c in figures))
    in_order = Window.orderBy("CRASH_MONTH")
    year = in_order.rowsBetween(-11, 0)
    return months.select(
        "CRASH_MONTH",
        *figures,
        F.lag("DEATHS", 12).over(in_order).alias("DEATHS_YEAR_BEFORE"),
        F.when(F.count(F.lit(1)).over(year) == 12, F.sum("DEATHS").over(year)).alias("DEATHS_12_MONTHS"),
    )


MONTHLY_CASUALTY_TREND_SQL = f"""
WITH {_LATEST_CTE},
m AS (SELECT CAST(date_trunc('month', CRASH_TS) AS DATE) AS CRASH_MONTH, count(DISTINCT CRASH_ID) AS c,
             sum(TOT_INJRY_CNT) AS i, sum(DEATH_CNT) AS d
      FROM latest WHERE CRASH_TS IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(unnest(generate_series(min(CRASH_MONTH), max(CRASH_MONTH), INTERVAL 1 MONTH)) AS DATE) AS CRASH_MONTH
      FROM m),
f AS (SELECT a.CRASH_MONTH, coalesce(c, 0) AS c, coalesce(i, 0) AS i, coalesce(d, 0) AS d
      FROM a LEFT JOIN m ON a.CRASH_MONTH = m.CRASH_MONTH)
SELECT CRASH_MONTH, CAST(c AS BIGINT) AS CRASHES, CAST(i AS BIGINT) AS INJURIES, CAST(d AS BIGINT) AS DEATHS,
       CAST(lag(d, 12) OVER (ORDER BY CRASH_MONTH) AS BIGINT) AS DEATHS_YEAR_BEFORE,
       CAST(CASE WHEN count(*) OVER y = 12 THEN sum(d) OVER y END AS BIGINT) AS DEATHS_12_MONTHS
FROM f WINDOW y AS (ORDER BY CRASH_MONTH ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""


def death_count_mismatches(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Units whose recorded deaths differ from the killed persons recorded for them.

    ``DEATH_CNT`` comes from the latest version of the unit and stays NULL
    where it is unknown, which counts as 0 in the comparison.  Killed persons
    without a unit number form one key per crash, which no unit has.
    """
    recorded = _current(units, "DEATH_CNT").withColumn("IN_UNITS", F.lit(True))
    killed = (
        persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
        .select(*UNIT_KEY, "PRSN_NBR")
        .distinct()
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("killed"))
    )
    both = recorded.join(killed, UNIT_KEY, "full").select(
        *UNIT_KEY,
        "DEATH_CNT",
        F.coalesce("killed", F.lit(0)).cast("bigint").alias("KILLED"),
        F.coalesce("IN_UNITS", F.lit(False)).alias("IN_UNITS"),
    )
    return both.where(F.coalesce("DEATH_CNT", F.lit(0)) != F.col("KILLED"))


DEATH_COUNT_MISMATCHES_SQL = f"""
WITH {_LATEST_CTE},
keys AS (SELECT CRASH_ID, UNIT_NBR FROM units UNION SELECT CRASH_ID, UNIT_NBR FROM primary_person),
k AS (SELECT CRASH_ID, UNIT_NBR, count(DISTINCT PRSN_NBR) AS n FROM primary_person
      WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY CRASH_ID, UNIT_NBR)
SELECT keys.CRASH_ID, keys.UNIT_NBR, l.DEATH_CNT, CAST(coalesce(k.n, 0) AS BIGINT) AS KILLED,
       l.CRASH_ID IS NOT NULL AS IN_UNITS
FROM keys
LEFT JOIN latest l ON keys.CRASH_ID = l.CRASH_ID AND keys.UNIT_NBR = l.UNIT_NBR
LEFT JOIN k ON keys.CRASH_ID = k.CRASH_ID AND keys.UNIT_NBR IS NOT DISTINCT FROM k.UNIT_NBR
WHERE coalesce(l.DEATH_CNT, 0) <> coalesce(k.n, 0)
"""


def collision_partner_outcomes(units: DataFrame) -> DataFrame:
    """Casualties in each body style by the body style it met, over crashes of two units.

    Each unit met the other one, so a crash counts from both sides.  Reports
    that are not linked to a crash are left out.
    """
    columns = ["VEH_BODY_STYL_ID", "TOT_INJRY_CNT", "DEATH_CNT"]
    unit = F.struct("UNIT_NBR", *columns)
    crashes = (
        _current(units, *columns)
        .where(F.col("CRASH_ID") != UNLINKED_CRASH)
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("units"), F.min(unit).alias("a"), F.max(unit).alias("b"))
        .where("units = 2")
    )
    a, b = F.col("a"), F.col("b")
    sides = F.array(F.struct(a.alias("own"), b.alias("other")), F.struct(b.alias("own"), a.alias("other")))
    met = crashes.select(F.explode(sides).alias("side")).select("side.own.*", F.col("side.other.VEH_BODY_STYL_ID").alias("OTHER_BODY_STYL_ID"))
    return met.groupBy("VEH_BODY_STYL_ID", "OTHER_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("UNITS"), _total("TOT_INJRY_CNT").alias("INJURIES"), _total("DEATH_CNT").alias("DEATHS")
    )


COLLISION_PARTNER_OUTCOMES_SQL = f"""
WITH {_LATEST_CTE},
two AS (SELECT CRASH_ID FROM latest WHERE CRASH_ID <> 99999999 GROUP BY CRASH_ID HAVING count(*) = 2)
SELECT a.VEH_BODY_STYL_ID, b.VEH_BODY_STYL_ID AS OTHER_BODY_STYL_ID, CAST(count(*) AS BIGINT) AS UNITS,
       CAST(coalesce(sum(a.TOT_INJRY_CNT), 0) AS BIGINT) AS INJURIES,
       CAST(coalesce(sum(a.DEATH_CNT), 0) AS BIGINT) AS DEATHS
FROM two JOIN latest a ON a.CRASH_ID = two.CRASH_ID
JOIN latest b ON b.CRASH_ID = two.CRASH_ID AND a.UNIT_NBR <> b.UNIT_NBR
GROUP BY a.VEH_BODY_STYL_ID, b.VEH_BODY_STYL_ID
"""


__all__ = [
    "bac_over_limit_by_licence_state",
    "collision_partner_outcomes",
    "contributing_factor_casualties",
    "death_count_mismatches",
    "monthly_casualty_trend",
]
