"""Conformed tables: current unit versions and per-unit, per-crash summaries.

Raw extracts re-deliver rows (exact repeats) and re-extract units with
corrected values and a later ``EXTRACT_TS``.  These tables collapse that
history to the current version of each unit and summarise the other
tables around it, so reports can count units and crashes once.

Each summary aggregates every input to the grain of the join key before
joining, so joins run between tables with one row per key; a crash id
that holds very many rows (such as the catch-all id for reports without
a crash) is reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import is_female, mentions_speed
from crashlens.operators import latest_versions, with_match_flag
from crashlens.schemas import UNIT_KEY


def units_latest_version(units: DataFrame, editions: int | None = None) -> DataFrame:
    """One row per unit key: its units row with the greatest ``EXTRACT_TS``.

    ``editions`` is used as in :func:`~crashlens.operators.latest_versions`.
    """
    return latest_versions(units, UNIT_KEY, "EXTRACT_TS", editions)


UNITS_LATEST_VERSION_SQL = """
SELECT DISTINCT u.* FROM units u
JOIN (SELECT CRASH_ID, UNIT_NBR, max(EXTRACT_TS) AS m FROM units GROUP BY CRASH_ID, UNIT_NBR) l
  ON u.CRASH_ID = l.CRASH_ID AND u.UNIT_NBR = l.UNIT_NBR AND u.EXTRACT_TS = l.m
"""


def _latest_columns(units: DataFrame, latest: DataFrame | None, *columns: str) -> DataFrame:
    """Unit key and ``columns`` of the current versions; only these are read from ``units``."""
    if latest is None:
        latest = units_latest_version(units.select(*UNIT_KEY, "EXTRACT_TS", *columns))
    return latest.select(*UNIT_KEY, *columns)


def state_casualty_report(units: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Per plate state over current unit versions: crashes, units, injuries, deaths.

    ``latest`` may hold the current versions already (for instance a
    written units_latest table); otherwise they are derived from ``units``.
    """
    latest = _latest_columns(units, latest, "VEH_LIC_STATE_ID", "TOT_INJRY_CNT", "DEATH_CNT")
    per_crash = latest.groupBy("VEH_LIC_STATE_ID", "CRASH_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("TOT_INJRY_CNT").alias("injuries"),
        F.sum("DEATH_CNT").alias("deaths"),
    )
    return per_crash.groupBy("VEH_LIC_STATE_ID").agg(
        F.count("CRASH_ID").alias("CRASHES"),
        F.sum("units").alias("UNITS"),
        F.coalesce(F.sum("injuries"), F.lit(0)).cast("bigint").alias("INJURIES"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("DEATHS"),
    )


_LATEST_CTE = """latest AS (
  SELECT DISTINCT u.* FROM units u
  JOIN (SELECT CRASH_ID, UNIT_NBR, max(EXTRACT_TS) AS m FROM units GROUP BY CRASH_ID, UNIT_NBR) l
    ON u.CRASH_ID = l.CRASH_ID AND u.UNIT_NBR = l.UNIT_NBR AND u.EXTRACT_TS = l.m)"""

STATE_CASUALTY_REPORT_SQL = f"""
WITH {_LATEST_CTE}
SELECT VEH_LIC_STATE_ID, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASHES,
       CAST(count(*) AS BIGINT) AS UNITS,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS INJURIES,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS DEATHS
FROM latest GROUP BY VEH_LIC_STATE_ID
"""


def _killed_drivers_per_unit(persons: DataFrame) -> DataFrame:
    killed = persons.where(
        (F.col("PRSN_TYPE_ID") == "DRIVER") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
    )
    return (
        killed.select(*UNIT_KEY, "PRSN_NBR")
        .distinct()
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("killed_drivers"))
    )


def _charges_per_unit(charges: DataFrame) -> DataFrame:
    """Distinct charges rows per unit key: all of them and those mentioning SPEED."""
    return (
        charges.distinct()
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("charges"), F.count_if(mentions_speed()).alias("speeding"))
    )


def make_risk_profile(
    units: DataFrame, persons: DataFrame, charges: DataFrame, latest: DataFrame | None = None
) -> DataFrame:
    """Per make of current unit versions: units, casualties, hit-and-runs,
    killed drivers and speeding charges (``latest`` as in
    :func:`state_casualty_report`)."""
    latest = _latest_columns(units, latest, "VEH_MAKE_ID", "VEH_HNR_FL", "TOT_INJRY_CNT", "DEATH_CNT")
    per_unit = (
        latest.join(_killed_drivers_per_unit(persons), UNIT_KEY, "left")
        .join(_charges_per_unit(charges).select(*UNIT_KEY, "speeding"), UNIT_KEY, "left")
    )
    casualties = F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT").cast("bigint")
    return per_unit.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("UNITS"),
        F.coalesce(F.sum(casualties), F.lit(0)).cast("bigint").alias("CASUALTIES"),
        F.count_if(F.col("VEH_HNR_FL") == "Y").alias("HIT_AND_RUN"),
        F.coalesce(F.sum("killed_drivers"), F.lit(0)).cast("bigint").alias("KILLED_DRIVERS"),
        F.coalesce(F.sum("speeding"), F.lit(0)).cast("bigint").alias("SPEEDING_CHARGES"),
    )


MAKE_RISK_PROFILE_SQL = f"""
WITH {_LATEST_CTE},
k AS (SELECT CRASH_ID, UNIT_NBR, count(DISTINCT PRSN_NBR) AS n FROM primary_person
      WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY CRASH_ID, UNIT_NBR),
s AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM charges)
      WHERE contains(CHARGE, 'SPEED') GROUP BY CRASH_ID, UNIT_NBR)
SELECT l.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS UNITS,
       CAST(coalesce(sum(l.TOT_INJRY_CNT + l.DEATH_CNT), 0) AS BIGINT) AS CASUALTIES,
       CAST(count(CASE WHEN l.VEH_HNR_FL = 'Y' THEN 1 END) AS BIGINT) AS HIT_AND_RUN,
       CAST(coalesce(sum(k.n), 0) AS BIGINT) AS KILLED_DRIVERS,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS SPEEDING_CHARGES
FROM latest l
LEFT JOIN k ON l.CRASH_ID = k.CRASH_ID AND l.UNIT_NBR = k.UNIT_NBR
LEFT JOIN s ON l.CRASH_ID = s.CRASH_ID AND l.UNIT_NBR = s.UNIT_NBR
GROUP BY l.VEH_MAKE_ID
"""


def unit_summary(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    damages: DataFrame,
    latest: DataFrame | None = None,
) -> DataFrame:
    """One row per current unit with its labels, persons, killed, charges and
    whether its crash has a damaged-property record (``latest`` as in
    :func:`state_casualty_report`)."""
    latest = _latest_columns(units, latest, "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID")
    latest = with_match_flag(latest, damages, ["CRASH_ID"], "HAS_DAMAGE_RECORD", counted=units)
    people = (
        persons.select(
            *UNIT_KEY, "PRSN_NBR", (F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed")
        )
        .groupBy(*UNIT_KEY, "PRSN_NBR")
        .agg(F.bool_or("killed").alias("killed"))
        .groupBy(*UNIT_KEY)
        .agg(
            F.count("PRSN_NBR").alias("PERSONS"),
            F.count_if(F.col("killed") & F.col("PRSN_NBR").isNotNull()).alias("KILLED"),
        )
    )
    charged = _charges_per_unit(charges).select(
        *UNIT_KEY, F.col("charges").alias("CHARGES"), F.col("speeding").alias("SPEEDING_CHARGES")
    )
    joined = latest.join(people, UNIT_KEY, "left").join(charged, UNIT_KEY, "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *UNIT_KEY,
        "VEH_MAKE_ID",
        "VEH_BODY_STYL_ID",
        "VEH_LIC_STATE_ID",
        F.coalesce("PERSONS", zero).alias("PERSONS"),
        F.coalesce("KILLED", zero).alias("KILLED"),
        F.coalesce("CHARGES", zero).alias("CHARGES"),
        F.coalesce("SPEEDING_CHARGES", zero).alias("SPEEDING_CHARGES"),
        "HAS_DAMAGE_RECORD",
    )


UNIT_SUMMARY_SQL = f"""
WITH {_LATEST_CTE},
p AS (SELECT CRASH_ID, UNIT_NBR, count(DISTINCT PRSN_NBR) AS persons,
             count(DISTINCT CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN PRSN_NBR END) AS killed
      FROM primary_person GROUP BY CRASH_ID, UNIT_NBR),
c AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS charges,
             count(CASE WHEN contains(CHARGE, 'SPEED') THEN 1 END) AS speeding
      FROM (SELECT DISTINCT * FROM charges) GROUP BY CRASH_ID, UNIT_NBR)
SELECT l.CRASH_ID, l.UNIT_NBR, l.VEH_MAKE_ID, l.VEH_BODY_STYL_ID, l.VEH_LIC_STATE_ID,
       CAST(coalesce(p.persons, 0) AS BIGINT) AS PERSONS,
       CAST(coalesce(p.killed, 0) AS BIGINT) AS KILLED,
       CAST(coalesce(c.charges, 0) AS BIGINT) AS CHARGES,
       CAST(coalesce(c.speeding, 0) AS BIGINT) AS SPEEDING_CHARGES,
       EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = l.CRASH_ID) AS HAS_DAMAGE_RECORD
FROM latest l
LEFT JOIN p ON l.CRASH_ID = p.CRASH_ID AND l.UNIT_NBR = p.UNIT_NBR
LEFT JOIN c ON l.CRASH_ID = c.CRASH_ID AND l.UNIT_NBR = c.UNIT_NBR
"""


def crash_summary(
    units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """One row per crash id seen in units, persons or charges, with counts and flags.

    Units are first reduced per unit key (latest deaths, earliest crash
    time) and then per crash; persons per (unit, person) and then per
    crash; charges to distinct rows and then per crash.  The three per-crash
    tables are combined with full outer joins on the crash id.
    """
    per_unit = (
        units.where(F.col("CRASH_ID").isNotNull())
        .groupBy(*UNIT_KEY)
        .agg(
            F.max_by("DEATH_CNT", "EXTRACT_TS").alias("deaths"),
            F.min("CRASH_TS").alias("crash_ts"),
        )
    )
    unit_side = per_unit.groupBy("CRASH_ID").agg(
        F.min("crash_ts").alias("CRASH_TS"),
        F.count("UNIT_NBR").alias("UNITS"),
        F.sum("deaths").alias("DEATHS"),
    )
    person_side = (
        persons.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
        .agg(F.bool_or(is_female()).alias("female"))
        .groupBy("CRASH_ID")
        .agg(
            F.count_if(F.col("UNIT_NBR").isNotNull() & F.col("PRSN_NBR").isNotNull()).alias("PERSONS"),
            F.bool_or("female").alias("FEMALE_INVOLVED"),
        )
    )
    charge_side = (
        charges.where(F.col("CRASH_ID").isNotNull())
        .distinct()
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("CHARGE_ROWS"))
    )
    damaged = damages.select("CRASH_ID").distinct().withColumn("HAS_DAMAGE_RECORD", F.lit(True))
    joined = (
        unit_side.join(person_side, "CRASH_ID", "full")
        .join(charge_side, "CRASH_ID", "full")
        .join(damaged, "CRASH_ID", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "CRASH_ID",
        "CRASH_TS",
        F.coalesce("UNITS", zero).alias("UNITS"),
        F.coalesce(F.col("DEATHS").cast("bigint"), zero).alias("DEATHS"),
        F.coalesce("PERSONS", zero).alias("PERSONS"),
        F.coalesce("FEMALE_INVOLVED", F.lit(False)).alias("FEMALE_INVOLVED"),
        F.coalesce("CHARGE_ROWS", zero).alias("CHARGE_ROWS"),
        F.coalesce("HAS_DAMAGE_RECORD", F.lit(False)).alias("HAS_DAMAGE_RECORD"),
    )


CRASH_SUMMARY_SQL = f"""
WITH {_LATEST_CTE},
ids AS (SELECT CRASH_ID FROM units WHERE CRASH_ID IS NOT NULL
        UNION SELECT CRASH_ID FROM primary_person WHERE CRASH_ID IS NOT NULL
        UNION SELECT CRASH_ID FROM charges WHERE CRASH_ID IS NOT NULL),
u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units, min(CRASH_TS) AS ts FROM units GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, sum(DEATH_CNT) AS deaths FROM latest GROUP BY CRASH_ID),
p AS (SELECT CRASH_ID,
             count(DISTINCT CASE WHEN UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL
                                 THEN struct_pack(a := UNIT_NBR, b := PRSN_NBR) END) AS persons,
             bool_or(PRSN_GNDR_ID = 'FEMALE') AS female
      FROM primary_person GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM charges) GROUP BY CRASH_ID)
SELECT ids.CRASH_ID, u.ts AS CRASH_TS,
       CAST(coalesce(u.units, 0) AS BIGINT) AS UNITS,
       CAST(coalesce(d.deaths, 0) AS BIGINT) AS DEATHS,
       CAST(coalesce(p.persons, 0) AS BIGINT) AS PERSONS,
       coalesce(p.female, false) AS FEMALE_INVOLVED,
       CAST(coalesce(c.n, 0) AS BIGINT) AS CHARGE_ROWS,
       EXISTS (SELECT 1 FROM damages x WHERE x.CRASH_ID = ids.CRASH_ID) AS HAS_DAMAGE_RECORD
FROM ids
LEFT JOIN u ON u.CRASH_ID = ids.CRASH_ID
LEFT JOIN d ON d.CRASH_ID = ids.CRASH_ID
LEFT JOIN p ON p.CRASH_ID = ids.CRASH_ID
LEFT JOIN c ON c.CRASH_ID = ids.CRASH_ID
"""


def build_conformed_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Write the conformed tables below ``out_dir`` and return their row counts.

    ``units_latest`` is written first, clustered by unit key; the unit
    summary, the make profile and the state report are then derived from
    that written table, so the latest versions are computed once, and the
    crash summary from the raw tables.  The four derived tables are
    written by concurrent jobs.  Returns ``table_name`` and ``row_count``
    per table.
    """
    from concurrent.futures import ThreadPoolExecutor

    from crashlens.sinks import write_table

    u, p, c, d = (tables[t] for t in ("units", "primary_person", "charges", "damages"))
    root = out_dir.rstrip("/")
    counts = {"units_latest": write_table(units_latest_version(u).sortWithinPartitions(*UNIT_KEY), f"{root}/units_latest", "parquet")}
    latest = spark.read.parquet(f"{root}/units_latest")
    derived = {
        "unit_summary": (unit_summary(u, p, c, d, latest=latest), UNIT_KEY),
        "crash_summary": (crash_summary(u, p, c, d), ["CRASH_ID"]),
        "make_risk_profile": (make_risk_profile(u, p, c, latest=latest), ["VEH_MAKE_ID"]),
        "state_casualty_report": (state_casualty_report(u, latest=latest), ["VEH_LIC_STATE_ID"]),
    }

    def write(item):
        name, (df, key) = item
        return name, write_table(df.sortWithinPartitions(*key), f"{root}/{name}", "parquet")

    with ThreadPoolExecutor(max_workers=len(derived)) as pool:
        counts.update(dict(pool.map(write, derived.items())))
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


# Row counts of the tables build_conformed_tables writes.
CONFORMED_TABLES_SQL = f"""
WITH {_LATEST_CTE}
SELECT 'units_latest' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM latest
UNION ALL SELECT 'unit_summary', CAST(count(*) AS BIGINT) FROM latest
UNION ALL SELECT 'crash_summary', CAST(count(*) AS BIGINT) FROM (
  SELECT CRASH_ID FROM units WHERE CRASH_ID IS NOT NULL
  UNION SELECT CRASH_ID FROM primary_person WHERE CRASH_ID IS NOT NULL
  UNION SELECT CRASH_ID FROM charges WHERE CRASH_ID IS NOT NULL)
UNION ALL SELECT 'make_risk_profile', CAST(count(DISTINCT coalesce(VEH_MAKE_ID, '<null>')) AS BIGINT) FROM latest
UNION ALL SELECT 'state_casualty_report', CAST(count(DISTINCT coalesce(VEH_LIC_STATE_ID, '<null>')) AS BIGINT) FROM latest
"""
