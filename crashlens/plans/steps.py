"""Relational steps the analyses are built from, each usable on its own.

These are the filters, joins, groupings and de-duplications inside the
ten analyses, exposed as queries of their own so that each step can be
inspected and checked separately.  Like the analyses, each has a DuckDB
statement of the same question for the test suite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import (
    casualty_total,
    damage_level,
    has_valid_licence,
    is_high_damage,
    is_killed_male,
    mentions_speed,
)
from crashlens.operators import rank_top_per_group, salted_key_join
from crashlens.plans.analyses import top_charge_states
from crashlens.schemas import UNIT_KEY


# -- single-table filters and projections ----------------------------------

def killed_male_persons(persons: DataFrame) -> DataFrame:
    """Person rows of killed males, with the fields a fatality review needs."""
    return persons.where(is_killed_male()).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_AGE", "PRSN_AIRBAG_ID"
    )


KILLED_MALE_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_TYPE_ID, PRSN_AGE, PRSN_AIRBAG_ID
FROM primary_person WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE'
"""


def licensed_persons(persons: DataFrame) -> DataFrame:
    """Person rows holding a valid driver licence class."""
    return persons.where(has_valid_licence()).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DRVR_LIC_CLS_ID"
    )


LICENSED_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_CLS_ID FROM primary_person
WHERE DRVR_LIC_CLS_ID IS NOT NULL AND DRVR_LIC_CLS_ID NOT IN ('UNKNOWN', 'UNLICENSED', 'NA')
"""


def unit_damage_levels(units: DataFrame) -> DataFrame:
    """Every units row with parsed damage levels and its casualty total."""
    return units.select(
        "CRASH_ID",
        "UNIT_NBR",
        "VEH_MAKE_ID",
        damage_level("VEH_DMAG_SCL_1_ID").alias("DMAG_LEVEL_1"),
        damage_level("VEH_DMAG_SCL_2_ID").alias("DMAG_LEVEL_2"),
        casualty_total().alias("TOT_CASLTY_CNT"),
    )


UNIT_DAMAGE_LEVELS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID,
       TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]', 0), '') AS INTEGER) AS DMAG_LEVEL_1,
       TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]', 0), '') AS INTEGER) AS DMAG_LEVEL_2,
       TOT_INJRY_CNT + DEATH_CNT AS TOT_CASLTY_CNT
FROM units
"""


def high_damage_units(units: DataFrame) -> DataFrame:
    """Units rows where either damage scale shows a level above 4."""
    return units.where(is_high_damage()).select(
        "CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"
    )


HIGH_DAMAGE_UNITS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID FROM units
WHERE TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]', 0), '') AS INTEGER) > 4
   OR TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]', 0), '') AS INTEGER) > 4
"""


# Plate states of the neighbouring region, the default list for units_in_states.
REGION_STATES = ("OK", "LA", "NM", "AR", "NA")


def units_in_states(units: DataFrame, states: Sequence[str] | DataFrame = REGION_STATES) -> DataFrame:
    """Units rows whose plate state equals one of ``states`` exactly.

    A literal list becomes an ``IN`` filter that reaches the Parquet scan;
    a DataFrame of states (a computed list of any size) is applied as a
    semi join instead.
    """
    cols = ["CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID"]
    if isinstance(states, DataFrame):
        kept = states.select(F.col(states.columns[0]).alias("VEH_LIC_STATE_ID"))
        return units.join(kept, "VEH_LIC_STATE_ID", "left_semi").select(*cols)
    states = list(states)
    if not states:
        return units.where(F.lit(False)).select(*cols)
    return units.where(F.col("VEH_LIC_STATE_ID").isin(states)).select(*cols)


UNITS_IN_STATES_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units
WHERE VEH_LIC_STATE_ID IN ('OK', 'LA', 'NM', 'AR', 'NA')
"""


def speeding_charge_rows(charges: DataFrame) -> DataFrame:
    """Charges whose text contains SPEED (case-sensitive)."""
    return charges.where(mentions_speed()).select("CRASH_ID", "UNIT_NBR", "CHARGE")


SPEEDING_CHARGE_ROWS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CHARGE FROM charges WHERE contains(CHARGE, 'SPEED')
"""


def distinct_units(units: DataFrame) -> DataFrame:
    """Distinct (unit key, make, colour) rows; NULLs compare equal."""
    return units.select(*UNIT_KEY, "VEH_MAKE_ID", "VEH_COLOR_ID").distinct()


DISTINCT_UNITS_SQL = """
SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_COLOR_ID FROM units
"""


# -- groupings ------------------------------------------------------------

def unit_rows_per_make(units: DataFrame) -> DataFrame:
    """Units rows per make, repeats and re-extracts counted."""
    return units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("ROW_COUNT"))


UNIT_ROWS_PER_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS ROW_COUNT FROM units GROUP BY VEH_MAKE_ID
"""


def distinct_crashes_with_units(units: DataFrame) -> DataFrame:
    """Number of distinct non-NULL crash ids in units."""
    crashes = units.where(F.col("CRASH_ID").isNotNull()).select("CRASH_ID").distinct()
    return crashes.agg(F.count(F.lit(1)).alias("CRASH_COUNT"))


DISTINCT_CRASHES_WITH_UNITS_SQL = """
SELECT CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASH_COUNT FROM units
"""


def distinct_unit_keys(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct non-NULL unit keys and all rows, per table."""
    parts = []
    for name, df in (("units", units), ("primary_person", persons), ("charges", charges)):
        keys = df.select(*UNIT_KEY)
        per_key = keys.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.count_if(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()).alias("UNIT_KEYS"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("ROWS"),
            ).select(F.lit(name).alias("TABLE_NAME"), "UNIT_KEYS", "ROWS")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DISTINCT_UNIT_KEYS_SQL = """
SELECT 'units' AS TABLE_NAME,
       CAST((SELECT count(*) FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
             WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL)) AS BIGINT) AS UNIT_KEYS,
       CAST((SELECT count(*) FROM units) AS BIGINT) AS ROWS
UNION ALL
SELECT 'primary_person',
       CAST((SELECT count(*) FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM primary_person
             WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL)) AS BIGINT),
       CAST((SELECT count(*) FROM primary_person) AS BIGINT)
UNION ALL
SELECT 'charges',
       CAST((SELECT count(*) FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges
             WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL)) AS BIGINT),
       CAST((SELECT count(*) FROM charges) AS BIGINT)
"""


def crashes_per_licence_state(units: DataFrame) -> DataFrame:
    """Distinct crashes per plate state (NULL a group)."""
    pairs = units.select("VEH_LIC_STATE_ID", "CRASH_ID").distinct()
    return pairs.groupBy("VEH_LIC_STATE_ID").agg(F.count("CRASH_ID").alias("CRASH_COUNT"))


CRASHES_PER_LICENCE_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASH_COUNT
FROM units GROUP BY VEH_LIC_STATE_ID
"""


def genders_per_crash(persons: DataFrame) -> DataFrame:
    """Per crash, the sorted set of recorded genders and whether it holds FEMALE.

    The set is bounded by the number of distinct gender labels, not by the
    crash's rows, and is built map-side before the shuffle.
    """
    return (
        persons.groupBy("CRASH_ID")
        .agg(F.sort_array(F.collect_set("PRSN_GNDR_ID")).alias("GENDERS"))
        .select("CRASH_ID", "GENDERS", F.array_contains("GENDERS", "FEMALE").alias("HAS_FEMALE"))
    )


GENDERS_PER_CRASH_SQL = """
SELECT CRASH_ID,
       coalesce(list_sort(list_distinct(list(PRSN_GNDR_ID) FILTER (WHERE PRSN_GNDR_ID IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS GENDERS,
       coalesce(bool_or(PRSN_GNDR_ID = 'FEMALE'), false) AS HAS_FEMALE
FROM primary_person GROUP BY CRASH_ID
"""


def top_make_per_body_style(units: DataFrame) -> DataFrame:
    """For each body style, every make with the most units rows, with the count."""
    per_pair = units.groupBy("VEH_BODY_STYL_ID", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("UNIT_ROWS"))
    top = rank_top_per_group(per_pair, ["VEH_BODY_STYL_ID"], "UNIT_ROWS", 1)
    return top.select("VEH_BODY_STYL_ID", "VEH_MAKE_ID", "UNIT_ROWS")


TOP_MAKE_PER_BODY_STYLE_SQL = """
WITH c AS (SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, count(*) AS n FROM units
           GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID)
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, CAST(n AS BIGINT) AS UNIT_ROWS
FROM (SELECT *, rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC) AS r FROM c)
WHERE r = 1
"""


# -- joins ----------------------------------------------------------------

def person_unit_rows(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every person row paired with every units row of the same unit key."""
    p = persons.select(*UNIT_KEY, "PRSN_NBR", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "DRVR_LIC_CLS_ID")
    u = units.select(*UNIT_KEY, "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_HNR_FL")
    return p.join(u, UNIT_KEY)


PERSON_UNIT_ROWS_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_GNDR_ID, p.PRSN_ETHNICITY_ID, p.DRVR_LIC_CLS_ID,
       u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID, u.VEH_HNR_FL
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def person_unit_charge_counts(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per unit key present in all three tables, its row counts and their product."""

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias(name))

    return (
        rows(persons, "PERSON_ROWS")
        .join(rows(units, "UNIT_ROWS"), UNIT_KEY)
        .join(rows(charges, "CHARGE_ROWS"), UNIT_KEY)
        .select(
            *UNIT_KEY,
            "PERSON_ROWS",
            "UNIT_ROWS",
            "CHARGE_ROWS",
            (F.col("PERSON_ROWS") * F.col("UNIT_ROWS") * F.col("CHARGE_ROWS")).alias("TRIPLES"),
        )
    )


PERSON_UNIT_CHARGE_COUNTS_SQL = """
WITH p AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM primary_person GROUP BY ALL),
     u AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM units GROUP BY ALL),
     c AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM charges GROUP BY ALL)
SELECT p.CRASH_ID, p.UNIT_NBR, CAST(p.n AS BIGINT) AS PERSON_ROWS, CAST(u.n AS BIGINT) AS UNIT_ROWS,
       CAST(c.n AS BIGINT) AS CHARGE_ROWS, CAST(p.n * u.n * c.n AS BIGINT) AS TRIPLES
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
       JOIN c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
"""


def crash_units_left(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes known from person rows, each with its units' plate states.

    Written as the left outer join's two halves: units rows of those
    crashes (a semi join whose hot crash ids, such as the catch-all id, are
    salted across tasks), plus one NULL row for each crash without units
    (an anti join against the distinct crash ids of units).
    """
    crashes = persons.where(F.col("CRASH_ID").isNotNull()).select("CRASH_ID").distinct()
    with_units = salted_key_join(
        units.select("CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID"), crashes, ["CRASH_ID"], "left_semi"
    )
    unit_crashes = units.select("CRASH_ID").distinct()
    without_units = crashes.join(unit_crashes, "CRASH_ID", "left_anti").select(
        "CRASH_ID",
        F.lit(None).cast("int").alias("UNIT_NBR"),
        F.lit(None).cast("string").alias("VEH_LIC_STATE_ID"),
    )
    return with_units.unionByName(without_units)


CRASH_UNITS_LEFT_SQL = """
SELECT c.CRASH_ID, u.UNIT_NBR, u.VEH_LIC_STATE_ID
FROM (SELECT DISTINCT CRASH_ID FROM primary_person WHERE CRASH_ID IS NOT NULL) c
LEFT JOIN units u ON c.CRASH_ID = u.CRASH_ID
"""


def units_without_damage_record(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Units rows of crashes that have no damaged-property record.

    Hot crash ids of units are salted across tasks (see
    :func:`crashlens.operators.salted_key_join`).
    """
    rows = units.select("CRASH_ID", "UNIT_NBR", "FIN_RESP_TYPE_ID")
    return salted_key_join(rows, damages, ["CRASH_ID"], "left_anti")


UNITS_WITHOUT_DAMAGE_RECORD_SQL = """
SELECT CRASH_ID, UNIT_NBR, FIN_RESP_TYPE_ID FROM units u
WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""


def units_in_top_charge_states(units: DataFrame, charges: DataFrame, top: int = 25) -> DataFrame:
    """Units rows whose plate state is among the top states by unit-charge pairs.

    The list is broadcast, since most units share one state.  It has one row
    for each plate label at most, and labels are codes, however many units
    there are.
    """
    states = top_charge_states(units, charges, top).select("VEH_LIC_STATE_ID")
    return units_in_states(units, F.broadcast(states.where(F.col("VEH_LIC_STATE_ID").isNotNull())))


UNITS_IN_TOP_CHARGE_STATES_SQL = """
WITH st AS (
  SELECT VEH_LIC_STATE_ID FROM (
    SELECT u.VEH_LIC_STATE_ID, rank() OVER (ORDER BY count(*) DESC) AS r
    FROM units u JOIN charges ch ON u.CRASH_ID = ch.CRASH_ID AND u.UNIT_NBR = ch.UNIT_NBR
    GROUP BY u.VEH_LIC_STATE_ID) WHERE r <= 25)
SELECT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units
WHERE VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM st)
"""


__all__ = [
    "crash_units_left",
    "crashes_per_licence_state",
    "distinct_crashes_with_units",
    "distinct_unit_keys",
    "distinct_units",
    "genders_per_crash",
    "high_damage_units",
    "killed_male_persons",
    "licensed_persons",
    "person_unit_charge_counts",
    "person_unit_rows",
    "speeding_charge_rows",
    "top_make_per_body_style",
    "unit_damage_levels",
    "unit_rows_per_make",
    "units_in_states",
    "units_in_top_charge_states",
    "units_without_damage_record",
]
