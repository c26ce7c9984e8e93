"""Profiles that bring in the licence, helmet and timing columns.

The report's ten analyses never read the licence endorsement and
restriction tables, the helmet codes or the crash times.  These profiles
do, with the same habits as the rest of the package: labels compare
exactly, repeated rows count once where a distinct count is asked for,
and every side is reduced to its join key before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import is_killed_driver
from crashlens.functions.time import utc_day
from crashlens.operators import latest_versions
from crashlens.schemas import UNIT_KEY


def licence_code_profile(
    endorse: DataFrame, restricts: DataFrame, persons: DataFrame
) -> DataFrame:
    """Per licence endorsement or restriction code: units, crashes, killed-driver units.

    One row per (``LICENCE_TABLE``, ``CODE``), where ``LICENCE_TABLE`` is
    ``endorse`` or ``restricts`` and a NULL code is a group.  ``UNITS`` counts
    distinct unit keys (both parts non-NULL) carrying the code, ``CRASHES``
    their distinct crash ids, and ``KILLED_DRIVER_UNITS`` those units with a
    person row of a killed driver.
    """
    killed = persons.where(is_killed_driver()).select(*UNIT_KEY).distinct().withColumn("_k", F.lit(1))
    parts = []
    for table, df, col in (
        ("endorse", endorse, "DRVR_LIC_ENDORS_ID"),
        ("restricts", restricts, "DRVR_LIC_RESTRIC_ID"),
    ):
        coded = (
            df.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
            .select(*UNIT_KEY, F.col(col).alias("CODE"))
            .distinct()
        )
        per_crash = (
            coded.join(killed, UNIT_KEY, "left")
            .groupBy("CODE", "CRASH_ID")
            .agg(F.count(F.lit(1)).alias("units"), F.count("_k").alias("killed"))
        )
        parts.append(
            per_crash.groupBy("CODE").agg(
                F.sum("units").alias("UNITS"),
                F.count(F.lit(1)).alias("CRASHES"),
                F.sum("killed").alias("KILLED_DRIVER_UNITS"),
            ).select(F.lit(table).alias("LICENCE_TABLE"), "CODE", "UNITS", "CRASHES", "KILLED_DRIVER_UNITS")
        )
    return parts[0].unionByName(parts[1])


LICENCE_CODE_PROFILE_SQL = """
WITH killed AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM primary_person
                WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED'),
codes AS (
  SELECT DISTINCT 'endorse' AS LICENCE_TABLE, CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID AS CODE FROM endorse
  WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'restricts', CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM restricts
  WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL)
SELECT c.LICENCE_TABLE, c.CODE, CAST(count(*) AS BIGINT) AS UNITS,
       CAST(count(DISTINCT c.CRASH_ID) AS BIGINT) AS CRASHES,
       CAST(count(k.CRASH_ID) AS BIGINT) AS KILLED_DRIVER_UNITS
FROM codes c LEFT JOIN killed k ON c.CRASH_ID = k.CRASH_ID AND c.UNIT_NBR = k.UNIT_NBR
GROUP BY c.LICENCE_TABLE, c.CODE
"""

# Person types of motorcycle riders and their passengers.
MOTORCYCLE_PERSON_TYPES = (
    "DRIVER OF MOTORCYCLE TYPE VEHICLE",
    "PASSENGER/OCCUPANT ON MOTORCYCLE TYPE VEHICLE",
)


def motorcycle_helmet_outcomes(persons: DataFrame) -> DataFrame:
    """Per helmet code of motorcycle riders and passengers: riders, killed, incapacitated.

    Persons are the distinct (crash id, unit number, person number) keys,
    all parts non-NULL, of person rows with a motorcycle person type.  A
    person counts for every helmet code its rows carry (NULL a group).
    ``KILLED`` and ``INCAPACITATED`` count those of them having a row with
    that injury severity under the same helmet code.
    """
    riders = persons.where(
        F.col("PRSN_TYPE_ID").isin(*MOTORCYCLE_PERSON_TYPES)
        & F.col("CRASH_ID").isNotNull()
        & F.col("UNIT_NBR").isNotNull()
        & F.col("PRSN_NBR").isNotNull()
    )
    per_person = riders.groupBy("PRSN_HELMET_ID", *UNIT_KEY, "PRSN_NBR").agg(
        F.bool_or(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"),
        F.bool_or(F.col("PRSN_INJRY_SEV_ID") == "INCAPACITATING INJURY").alias("incapacitated"),
    )
    return per_person.groupBy("PRSN_HELMET_ID").agg(
        F.count(F.lit(1)).alias("RIDERS"),
        F.count_if(F.col("killed")).alias("KILLED"),
        F.count_if(F.col("incapacitated")).alias("INCAPACITATED"),
    )


MOTORCYCLE_HELMET_OUTCOMES_SQL = """
SELECT PRSN_HELMET_ID, CAST(count(*) AS BIGINT) AS RIDERS,
       CAST(count(CASE WHEN killed THEN 1 END) AS BIGINT) AS KILLED,
       CAST(count(CASE WHEN incap THEN 1 END) AS BIGINT) AS INCAPACITATED
FROM (SELECT PRSN_HELMET_ID, CRASH_ID, UNIT_NBR, PRSN_NBR,
             bool_or(PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
             bool_or(PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY') AS incap
      FROM primary_person
      WHERE PRSN_TYPE_ID IN ('DRIVER OF MOTORCYCLE TYPE VEHICLE', 'PASSENGER/OCCUPANT ON MOTORCYCLE TYPE VEHICLE')
        AND CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL
      GROUP BY ALL)
GROUP BY PRSN_HELMET_ID
"""


def crashes_by_hour_and_weekday(units: DataFrame) -> DataFrame:
    """Crashes, injuries and deaths per UTC weekday and hour over current unit versions.

    ``WEEKDAY`` runs 1 (Monday) to 7 (Sunday) and ``HOUR`` 0 to 23, both of
    ``CRASH_TS`` in UTC whatever the session time zone.  Units without a
    crash time are left out.  ``CRASHES`` counts distinct crash ids among the
    slot's units; ``INJURIES`` and ``DEATHS`` sum their counts, NULLs
    skipped, 0 when all are NULL.
    """
    latest = latest_versions(units.select(*UNIT_KEY, "CRASH_TS", "TOT_INJRY_CNT", "DEATH_CNT", "EXTRACT_TS"))
    micros = F.unix_micros("CRASH_TS")
    day = F.floor(micros / F.lit(86_400_000_000))
    timed = latest.where(F.col("CRASH_TS").isNotNull()).select(
        "CRASH_ID",
        # 1970-01-01 was a Thursday, day 4 of a Monday-first week.
        (F.pmod(day + F.lit(3), F.lit(7)) + 1).cast("int").alias("WEEKDAY"),
        F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int").alias("HOUR"),
        "TOT_INJRY_CNT",
        "DEATH_CNT",
    )
    per_crash = timed.groupBy("WEEKDAY", "HOUR", "CRASH_ID").agg(
        F.sum("TOT_INJRY_CNT").alias("inj"), F.sum("DEATH_CNT").alias("dead")
    )
    return per_crash.groupBy("WEEKDAY", "HOUR").agg(
        F.count("CRASH_ID").alias("CRASHES"),
        F.coalesce(F.sum("inj"), F.lit(0)).cast("bigint").alias("INJURIES"),
        F.coalesce(F.sum("dead"), F.lit(0)).cast("bigint").alias("DEATHS"),
    )


CRASHES_BY_HOUR_AND_WEEKDAY_SQL = """
WITH latest AS (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.CRASH_TS, u.TOT_INJRY_CNT, u.DEATH_CNT FROM units u
  JOIN (SELECT CRASH_ID, UNIT_NBR, max(EXTRACT_TS) AS m FROM units GROUP BY CRASH_ID, UNIT_NBR) l
    ON u.CRASH_ID = l.CRASH_ID AND u.UNIT_NBR = l.UNIT_NBR AND u.EXTRACT_TS = l.m)
SELECT CAST(isodow(timezone('UTC', CRASH_TS)) AS INTEGER) AS WEEKDAY,
       CAST(hour(timezone('UTC', CRASH_TS)) AS INTEGER) AS HOUR,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASHES,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS INJURIES,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS DEATHS
FROM latest WHERE CRASH_TS IS NOT NULL
GROUP BY ALL
"""


_DAY_MICROS = 86_400_000_000


def reporting_lag_by_state(units: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How late unit records reach the extracts, per plate state and extract month.

    Over distinct units rows with both a crash time and an extract time:
    one row per (``VEH_LIC_STATE_ID``, ``EXTRACT_MONTH``), NULL state a
    group, where ``EXTRACT_MONTH`` is the first day of the UTC month of
    ``EXTRACT_TS``.  ``UNIT_ROWS`` counts the rows, ``LATE_ROWS`` those
    extracted more than ``late_after_days`` days after the crash, and
    ``MAX_LAG_DAYS`` is the longest lag in whole days.
    """
    rows = (
        units.select("VEH_LIC_STATE_ID", "CRASH_ID", "UNIT_NBR", "CRASH_TS", "EXTRACT_TS")
        .where(F.col("CRASH_TS").isNotNull() & F.col("EXTRACT_TS").isNotNull())
        .distinct()
    )
    lag = F.unix_micros("EXTRACT_TS") - F.unix_micros("CRASH_TS")
    return rows.groupBy(
        "VEH_LIC_STATE_ID", F.trunc(utc_day("EXTRACT_TS"), "month").alias("EXTRACT_MONTH")
    ).agg(
        F.count(F.lit(1)).alias("UNIT_ROWS"),
        F.count_if(lag > F.lit(late_after_days * _DAY_MICROS)).alias("LATE_ROWS"),
        F.floor(F.max(lag) / F.lit(_DAY_MICROS)).cast("int").alias("MAX_LAG_DAYS"),
    )


REPORTING_LAG_BY_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, CAST(date_trunc('month', timezone('UTC', EXTRACT_TS)) AS DATE) AS EXTRACT_MONTH,
       CAST(count(*) AS BIGINT) AS UNIT_ROWS,
       CAST(count(CASE WHEN epoch_us(EXTRACT_TS) - epoch_us(CRASH_TS) > 30 * 86400000000 THEN 1 END) AS BIGINT)
         AS LATE_ROWS,
       CAST(floor(max(epoch_us(EXTRACT_TS) - epoch_us(CRASH_TS)) / 86400000000) AS INTEGER) AS MAX_LAG_DAYS
FROM (SELECT DISTINCT VEH_LIC_STATE_ID, CRASH_ID, UNIT_NBR, CRASH_TS, EXTRACT_TS FROM units
      WHERE CRASH_TS IS NOT NULL AND EXTRACT_TS IS NOT NULL)
GROUP BY ALL
"""
