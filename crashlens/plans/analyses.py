"""The ten crash-report analyses, as coded, and three corrected variants.

Each analysis is a pure function from input DataFrames to a lazy result
DataFrame; nothing runs until the result is written or collected.  Inputs
are used as they are: repeated rows and re-extracts add weight exactly
where the analysis's definition says they do, so de-duplicating inputs
beforehand would change answers.

Plans are shaped for large inputs:

* Existence tests are semi or anti joins, never inner joins followed by
  a distinct.  The lookup side is de-duplicated first: adaptive execution
  can split a skewed streamed side but not a skewed lookup side, and the
  map-side partial aggregation collapses a hot key before the shuffle.
* Where an analysis counts rows of a many-to-many join, the other tables
  are first counted per unit key (map-side, so a hot key is reduced before
  the shuffle) and units, the largest table, joins them as it is: every
  units row meets at most one row per key and label and adds the product
  of the counts.  The fan-out is never materialised.
* Global rankings run over aggregated tables only (one row per make, state
  or ZIP), where Spark limits each task to its own top rows before the
  single-partition window.
* Computed lists (top states, top colours) filter through semi joins, so
  they never pass through the Spark driver; adaptive execution broadcasts them
  once their run-time size is known to be small.

Every analysis has a DuckDB statement of the same question over tables
registered under their own names; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import (
    has_valid_licence,
    is_high_damage,
    is_female,
    is_killed_male,
    mentions_speed,
)
from crashlens.operators import keep_values_in, positions, rank_top, rank_top_per_group
from crashlens.schemas import UNIT_KEY


def _key_not_null(df: DataFrame) -> DataFrame:
    return df.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())


# --------------------------------------------------------------------------
# 1. Crashes with more than two killed males
# --------------------------------------------------------------------------

def male_fatalities_as_coded(persons: DataFrame) -> DataFrame:
    """Crashes with more than two killed males, as originally coded.

    The original counts distinct crash ids *within* each crash, which is at
    most 1, so the threshold is never met and the result is always empty.
    Kept for compatibility of the published report; see
    :func:`male_fatality_crashes` for the intended count.
    """
    col = "CRASH_COUNT_WITH_GREATER_THAN_TWO_MALES"
    return (
        persons.where(is_killed_male())
        .groupBy("CRASH_ID")
        .agg(F.count_distinct("CRASH_ID").alias(col))
        .where(F.col(col) > 2)
        .select(col)
    )


MALE_FATALITIES_AS_CODED_SQL = """
SELECT CAST(c AS BIGINT) AS CRASH_COUNT_WITH_GREATER_THAN_TWO_MALES
FROM (SELECT CRASH_ID, count(DISTINCT CRASH_ID) AS c FROM primary_person
      WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE' GROUP BY CRASH_ID)
WHERE c > 2
"""


def male_fatality_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Number of crashes with more than ``more_than`` killed-male person rows."""
    per_crash = (
        persons.where(is_killed_male() & F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_crash.where(F.col("n") > more_than).agg(
        F.count(F.lit(1)).alias("CRASH_COUNT_WITH_GREATER_THAN_TWO_MALES")
    )


MALE_FATALITY_CRASHES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS CRASH_COUNT_WITH_GREATER_THAN_TWO_MALES
FROM (SELECT CRASH_ID FROM primary_person
      WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE' AND CRASH_ID IS NOT NULL
      GROUP BY CRASH_ID HAVING count(*) > 2)
"""


# --------------------------------------------------------------------------
# 2. Charged motorcycles
# --------------------------------------------------------------------------

def charged_motorcycle_keys(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Unit keys of motorcycle units rows that have a charge, repeats kept."""
    motorcycles = units.where(F.col("VEH_BODY_STYL_ID") == "MOTORCYCLE").select(*UNIT_KEY)
    return motorcycles.join(charges.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_semi")


def charged_motorcycle_unit_numbers(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct unit numbers among charged motorcycle units, as originally coded.

    Counts ``UNIT_NBR`` alone, so motorcycles of different crashes that
    share a unit number count once.  See :func:`charged_motorcycles`.
    """
    return charged_motorcycle_keys(units, charges).agg(
        F.count_distinct("UNIT_NBR").alias("TWO_WHEELERS_BOOKED_FOR_CRASH")
    )


CHARGED_MOTORCYCLE_UNIT_NUMBERS_SQL = """
SELECT CAST(count(DISTINCT c.UNIT_NBR) AS BIGINT) AS TWO_WHEELERS_BOOKED_FOR_CRASH
FROM charges c
WHERE EXISTS (SELECT 1 FROM units u WHERE u.VEH_BODY_STYL_ID = 'MOTORCYCLE'
              AND u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR)
"""


def charged_motorcycles(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Number of distinct motorcycle units (unit keys) with at least one charge."""
    keys = _key_not_null(charged_motorcycle_keys(units, charges)).distinct()
    return keys.agg(F.count(F.lit(1)).alias("TWO_WHEELERS_BOOKED_FOR_CRASH"))


CHARGED_MOTORCYCLES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS TWO_WHEELERS_BOOKED_FOR_CRASH
FROM (SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM units u
      WHERE u.VEH_BODY_STYL_ID = 'MOTORCYCLE' AND u.CRASH_ID IS NOT NULL AND u.UNIT_NBR IS NOT NULL
        AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR))
"""


# --------------------------------------------------------------------------
# 3. Makes of units whose driver died with the airbag not deployed
# --------------------------------------------------------------------------

def airbag_fatality_makes(persons: DataFrame, units: DataFrame, top: int = 5) -> DataFrame:
    """Top makes by killed drivers whose airbag did not deploy.

    Each qualifying person row pairs with every distinct (unit key, make)
    of its own unit; pairs are counted per make and ranked.  The persons
    are counted per unit key before the join, so the join carries one row
    per unit and make.
    """
    killed = (
        persons.where(
            (F.col("PRSN_TYPE_ID") == "DRIVER")
            & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
            & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
        )
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = units.select(*UNIT_KEY, "VEH_MAKE_ID").join(killed, UNIT_KEY).distinct()
    per_make = pairs.groupBy("VEH_MAKE_ID").agg(F.sum("n").alias("n"))
    return rank_top(per_make, "n", top).select("RANK", "VEH_MAKE_ID")


AIRBAG_FATALITY_MAKES_SQL = """
WITH m AS (
  SELECT u.VEH_MAKE_ID, count(*) AS n
  FROM primary_person p
  JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units) u
    ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
    AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
  GROUP BY u.VEH_MAKE_ID)
SELECT CAST(r AS INTEGER) AS RANK, VEH_MAKE_ID
FROM (SELECT VEH_MAKE_ID, rank() OVER (ORDER BY n DESC) AS r FROM m) WHERE r <= 5
"""


# --------------------------------------------------------------------------
# 4. Hit-and-run vehicles with a licensed person
# --------------------------------------------------------------------------

def licensed_hit_and_run_keys(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit keys of hit-and-run units rows with a validly licensed person, repeats kept."""
    hit_and_run = units.where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY)
    licensed = persons.where(has_valid_licence()).select(*UNIT_KEY).distinct()
    return hit_and_run.join(licensed, UNIT_KEY, "left_semi")


def licensed_hit_and_run(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Number of hit-and-run units that have a person with a valid licence."""
    keys = _key_not_null(licensed_hit_and_run_keys(units, persons)).distinct()
    return keys.agg(F.count(F.lit(1)).alias("HIT_AND_RUN_VEHICLE_COUNT"))


LICENSED_HIT_AND_RUN_SQL = """
SELECT CAST(count(*) AS BIGINT) AS HIT_AND_RUN_VEHICLE_COUNT
FROM (SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM units u
      WHERE u.VEH_HNR_FL = 'Y' AND u.CRASH_ID IS NOT NULL AND u.UNIT_NBR IS NOT NULL
        AND EXISTS (SELECT 1 FROM primary_person p
                    WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                      AND p.DRVR_LIC_CLS_ID IS NOT NULL
                      AND p.DRVR_LIC_CLS_ID NOT IN ('UNKNOWN', 'UNLICENSED', 'NA')))
"""


# --------------------------------------------------------------------------
# 5. State with most crashes without a female person
# --------------------------------------------------------------------------

def female_free_crashes(persons: DataFrame) -> DataFrame:
    """Crashes that have person rows, none of them recorded as ``FEMALE``.

    A NULL gender does not count as female.  ``PERSON_ROWS`` counts the
    crash's person rows, repeats included.
    """
    return (
        persons.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("PERSON_ROWS"), F.count_if(is_female()).alias("_f"))
        .where(F.col("_f") == 0)
        .select("CRASH_ID", "PERSON_ROWS")
    )


FEMALE_FREE_CRASHES_SQL = """
SELECT CRASH_ID, CAST(count(*) AS BIGINT) AS PERSON_ROWS
FROM primary_person WHERE CRASH_ID IS NOT NULL
GROUP BY CRASH_ID
HAVING count(CASE WHEN PRSN_GNDR_ID = 'FEMALE' THEN 1 END) = 0
"""


def top_state_no_female(units: DataFrame, persons: DataFrame) -> DataFrame:
    """The vehicle licence state with most crashes in which no person is female.

    Every units row of a qualifying crash attaches the crash to its plate
    state, so a crash can count for several states; a crash without units
    counts for the NULL state.  Ties go to the smallest state, NULL last.
    Crash-to-state pairs are de-duplicated before the join, which also
    reduces the catch-all crash id to one row per state.
    """
    crashes = female_free_crashes(persons).select("CRASH_ID")
    crash_states = units.select("CRASH_ID", "VEH_LIC_STATE_ID").distinct()
    per_state = (
        crashes.join(crash_states, "CRASH_ID", "left")
        .groupBy("VEH_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_state.orderBy(F.col("n").desc(), F.col("VEH_LIC_STATE_ID").asc_nulls_last())
        .limit(1)
        .select(F.col("VEH_LIC_STATE_ID").alias("STATE_WITH_MOST_CRASHES_NO_FEMALE_INVOLVED"))
    )


TOP_STATE_NO_FEMALE_SQL = """
WITH q AS (
  SELECT CRASH_ID FROM primary_person WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID
  HAVING count(CASE WHEN PRSN_GNDR_ID = 'FEMALE' THEN 1 END) = 0),
s AS (
  SELECT u.VEH_LIC_STATE_ID, count(DISTINCT q.CRASH_ID) AS n
  FROM q LEFT JOIN units u ON q.CRASH_ID = u.CRASH_ID
  GROUP BY u.VEH_LIC_STATE_ID)
SELECT VEH_LIC_STATE_ID AS STATE_WITH_MOST_CRASHES_NO_FEMALE_INVOLVED
FROM s ORDER BY n DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""


# --------------------------------------------------------------------------
# 6. Makes by injuries plus deaths
# --------------------------------------------------------------------------

def casualties_per_make(units: DataFrame) -> DataFrame:
    """Injuries plus deaths per make over distinct unit records.

    Exact repeats of (unit key, make, injuries, deaths) count once; a
    re-extract with other counts counts again.  A row with a NULL count adds
    nothing; a make none of whose rows adds has a NULL total.
    """
    rows = units.select(*UNIT_KEY, "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT").distinct()
    total = F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT").cast("bigint")
    return rows.groupBy("VEH_MAKE_ID").agg(F.sum(total).alias("CASUALTIES"))


CASUALTIES_PER_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS CASUALTIES
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, TOT_INJRY_CNT, DEATH_CNT FROM units)
GROUP BY VEH_MAKE_ID
"""

def _casualty_order() -> list:
    return [F.col("CASUALTIES").desc_nulls_last(), F.col("VEH_MAKE_ID").asc_nulls_last()]


def makes_by_casualties_top_k(units: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` makes with most casualties, numbered 1..k in a total order.

    Order: casualties descending (NULL last), then make ascending (NULL
    last), so ties are broken deterministically.
    """
    ranked = positions(casualties_per_make(units), _casualty_order(), 1, k)
    return ranked.select(F.col("POSITION").cast("int"), "VEH_MAKE_ID", "CASUALTIES")


MAKES_BY_CASUALTIES_TOP_K_SQL = """
WITH c AS (
  SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS CASUALTIES
  FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, TOT_INJRY_CNT, DEATH_CNT FROM units)
  GROUP BY VEH_MAKE_ID)
SELECT CAST(p AS INTEGER) AS POSITION, VEH_MAKE_ID, CASUALTIES
FROM (SELECT *, row_number() OVER (ORDER BY CASUALTIES DESC NULLS LAST,
                                   VEH_MAKE_ID ASC NULLS LAST) AS p FROM c)
WHERE p <= 5
"""


def casualty_makes_3_to_5(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions ``first`` to ``last`` by casualties (positions, not ranks)."""
    return positions(casualties_per_make(units), _casualty_order(), first, last).select("VEH_MAKE_ID")


CASUALTY_MAKES_3_TO_5_SQL = """
WITH c AS (
  SELECT VEH_MAKE_ID, sum(TOT_INJRY_CNT + DEATH_CNT) AS CASUALTIES
  FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, TOT_INJRY_CNT, DEATH_CNT FROM units)
  GROUP BY VEH_MAKE_ID)
SELECT VEH_MAKE_ID
FROM (SELECT *, row_number() OVER (ORDER BY CASUALTIES DESC NULLS LAST,
                                   VEH_MAKE_ID ASC NULLS LAST) AS p FROM c)
WHERE p BETWEEN 3 AND 5
"""


# --------------------------------------------------------------------------
# 7. Top ethnicity per body style
# --------------------------------------------------------------------------

def pairs_per_style_ethnicity(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit-person pairs per (body style, ethnicity) over the unit-key join.

    Every units row pairs with every person row of the same unit key.
    Persons are counted per (unit key, ethnicity) first, so each units row
    meets one row per ethnicity of its unit and adds that count: the pairs
    are counted without being materialised, and a unit key repeated many
    times in units stays on the side adaptive execution can split.
    """
    p = persons.groupBy(*UNIT_KEY, "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("p_n"))
    return (
        units.select(*UNIT_KEY, "VEH_BODY_STYL_ID")
        .join(p, UNIT_KEY)
        .groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
        .agg(F.sum("p_n").alias("PAIR_COUNT"))
    )


PAIRS_PER_STYLE_ETHNICITY_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, CAST(count(*) AS BIGINT) AS PAIR_COUNT
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
"""


def top_ethnicity_per_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style, every ethnicity with the largest pair count."""
    pairs = pairs_per_style_ethnicity(units, persons)
    top = rank_top_per_group(pairs, ["VEH_BODY_STYL_ID"], "PAIR_COUNT", 1)
    return top.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_PER_BODY_STYLE_SQL = """
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID
FROM (SELECT *, rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC) AS r FROM c)
WHERE r = 1
"""


# --------------------------------------------------------------------------
# 8. ZIP codes with most positive alcohol results
# --------------------------------------------------------------------------

_ALCOHOL_RANK = "RANK_OF_HIGHEST_CRASHES_DUE_TO_ALCOHOL"


def _positive_alcohol(persons: DataFrame) -> DataFrame:
    return persons.where((F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col("DRVR_ZIP").isNotNull())


def alcohol_zips_by_person(persons: DataFrame, top: int = 5) -> DataFrame:
    """Top driver ZIP codes by person rows with a positive alcohol result.

    As originally coded this counts persons, not crashes; see
    :func:`alcohol_zips_by_crash`.  ZIP codes compare as exact strings.
    """
    per_zip = _positive_alcohol(persons).groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("n"))
    return rank_top(per_zip, "n", top, _ALCOHOL_RANK).select(_ALCOHOL_RANK, "DRVR_ZIP")


ALCOHOL_ZIPS_BY_PERSON_SQL = """
WITH c AS (SELECT DRVR_ZIP, count(*) AS n FROM primary_person
           WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP IS NOT NULL GROUP BY DRVR_ZIP)
SELECT CAST(r AS INTEGER) AS RANK_OF_HIGHEST_CRASHES_DUE_TO_ALCOHOL, DRVR_ZIP
FROM (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM c) WHERE r <= 5
"""


def alcohol_zips_by_crash(persons: DataFrame, top: int = 5) -> DataFrame:
    """Top driver ZIP codes by distinct crashes with a positive alcohol result."""
    pairs = _positive_alcohol(persons).where(F.col("CRASH_ID").isNotNull())
    per_zip = (
        pairs.select("DRVR_ZIP", "CRASH_ID")
        .distinct()
        .groupBy("DRVR_ZIP")
        .agg(F.count(F.lit(1)).alias("CRASH_COUNT"))
    )
    return rank_top(per_zip, "CRASH_COUNT", top, _ALCOHOL_RANK).select(
        _ALCOHOL_RANK, "DRVR_ZIP", "CRASH_COUNT"
    )


ALCOHOL_ZIPS_BY_CRASH_SQL = """
WITH c AS (SELECT DRVR_ZIP, count(DISTINCT CRASH_ID) AS n FROM primary_person
           WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP IS NOT NULL AND CRASH_ID IS NOT NULL
           GROUP BY DRVR_ZIP)
SELECT CAST(r AS INTEGER) AS RANK_OF_HIGHEST_CRASHES_DUE_TO_ALCOHOL, DRVR_ZIP,
       CAST(n AS BIGINT) AS CRASH_COUNT
FROM (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM c) WHERE r <= 5
"""


# --------------------------------------------------------------------------
# 9. Insured, badly damaged crashes without a damaged-property record
# --------------------------------------------------------------------------

def insured_high_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with an insured unit of damage level above 4 and no damage record.

    The filters run first and both sides' crash ids are de-duplicated
    before the anti join, so a crash id with many rows enters it once.
    """
    crashes = (
        units.where(
            F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")
            & is_high_damage()
            & F.col("CRASH_ID").isNotNull()
        )
        .select("CRASH_ID")
        .distinct()
    )
    without_record = crashes.join(damages.select("CRASH_ID").distinct(), "CRASH_ID", "left_anti")
    return without_record.agg(F.count(F.lit(1)).alias("COUNT_OF_CRASHES"))


_DUCK_LEVEL = "TRY_CAST(NULLIF(regexp_extract({c}, '[0-9]', 0), '') AS INTEGER)"

INSURED_HIGH_DAMAGE_SQL = f"""
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS COUNT_OF_CRASHES
FROM units u
WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
  AND contains(u.FIN_RESP_TYPE_ID, 'INSURANCE')
  AND ({_DUCK_LEVEL.format(c='u.VEH_DMAG_SCL_1_ID')} > 4
       OR {_DUCK_LEVEL.format(c='u.VEH_DMAG_SCL_2_ID')} > 4)
"""


# --------------------------------------------------------------------------
# 10. Makes by speeding charges in the top states and colours
# --------------------------------------------------------------------------

def _unit_charge_counts(charges: DataFrame) -> DataFrame:
    return charges.groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("c_all"), F.count_if(mentions_speed()).alias("c_speed")
    )


def _top_charge_states(units: DataFrame, c: DataFrame, top: int) -> DataFrame:
    per_state = (
        units.select(*UNIT_KEY, "VEH_LIC_STATE_ID")
        .join(c.select(*UNIT_KEY, "c_all"), UNIT_KEY)
        .groupBy("VEH_LIC_STATE_ID")
        .agg(F.sum("c_all").alias("OFFENCE_COUNT"))
    )
    return rank_top(per_state, "OFFENCE_COUNT", top)


def top_charge_states(units: DataFrame, charges: DataFrame, top: int = 25) -> DataFrame:
    """States ranked by unit-charge pairs on the unit key, rank at most ``top``.

    Charges are counted per unit key first; each units row then adds its
    key's count, which equals counting the pairs.
    """
    ranked = _top_charge_states(units, _unit_charge_counts(charges), top)
    return ranked.select("VEH_LIC_STATE_ID", "OFFENCE_COUNT", "RANK")


TOP_CHARGE_STATES_SQL = """
WITH c AS (
  SELECT u.VEH_LIC_STATE_ID, count(*) AS n
  FROM units u JOIN charges ch ON u.CRASH_ID = ch.CRASH_ID AND u.UNIT_NBR = ch.UNIT_NBR
  GROUP BY u.VEH_LIC_STATE_ID)
SELECT VEH_LIC_STATE_ID, CAST(n AS BIGINT) AS OFFENCE_COUNT, CAST(r AS INTEGER) AS RANK
FROM (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM c) WHERE r <= 25
"""


def _top_colours(unit_colours: DataFrame, top: int) -> DataFrame:
    per_colour = unit_colours.distinct().groupBy("VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("UNIT_COUNT"))
    return rank_top(per_colour, "UNIT_COUNT", top)


def top_colours(units: DataFrame, top: int = 10) -> DataFrame:
    """Colours ranked by distinct (unit key, colour) rows, rank at most ``top``."""
    ranked = _top_colours(units.select(*UNIT_KEY, "VEH_COLOR_ID"), top)
    return ranked.select("VEH_COLOR_ID", "UNIT_COUNT", "RANK")


TOP_COLOURS_SQL = """
WITH c AS (SELECT VEH_COLOR_ID, count(*) AS n
           FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM units) GROUP BY VEH_COLOR_ID)
SELECT VEH_COLOR_ID, CAST(n AS BIGINT) AS UNIT_COUNT, CAST(r AS INTEGER) AS RANK
FROM (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM c) WHERE r <= 10
"""


def speeding_makes(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    top: int = 5,
    top_states: int = 25,
    top_colours: int = 10,
) -> DataFrame:
    """Top makes by speeding charges of licensed drivers in top states and colours.

    The counted rows are the (person, unit, charge) triples of a unit key
    whose unit has a kept plate state and colour, whose charge mentions
    SPEED and whose person holds a valid licence.  Charges and licensed
    persons are counted per unit key first, so every units row meets at
    most one row of each and adds the product of the two counts.  The sums
    per state, make and colour make a small table, to which the lists of
    states and colours are applied: units never travel by state or colour.
    """
    labels = ["VEH_MAKE_ID", "VEH_COLOR_ID"]
    p = persons.where(has_valid_licence()).groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("p_n"))
    per_label = (
        units.select(*UNIT_KEY, "VEH_LIC_STATE_ID", *labels)
        .join(_unit_charge_counts(charges), UNIT_KEY)
        .join(p, UNIT_KEY, "left")
        .groupBy("VEH_LIC_STATE_ID", *labels)
        .agg(F.sum("c_all").alias("c_all"), F.sum(F.col("c_speed") * F.col("p_n")).alias("n"))
    )
    per_state = per_label.groupBy("VEH_LIC_STATE_ID").agg(
        F.sum("c_all").alias("OFFENCE_COUNT"), F.collect_list(F.struct(*labels, "n")).alias("parts")
    )
    states = rank_top(per_state, "OFFENCE_COUNT", top_states).where(F.col("VEH_LIC_STATE_ID").isNotNull())
    parts = states.select(F.explode("parts").alias("part")).select("part.*").where(F.col("n") > 0)
    colours = _top_colours(units.select(*UNIT_KEY, "VEH_COLOR_ID"), top_colours)
    triples = keep_values_in(parts, colours, "VEH_COLOR_ID").groupBy("VEH_MAKE_ID").agg(F.sum("n").alias("n"))
    return rank_top(triples, "n", top).select("RANK", "VEH_MAKE_ID")


SPEEDING_MAKES_SQL = """
WITH st AS (
  SELECT VEH_LIC_STATE_ID FROM (
    SELECT u.VEH_LIC_STATE_ID, rank() OVER (ORDER BY count(*) DESC) AS r
    FROM units u JOIN charges ch ON u.CRASH_ID = ch.CRASH_ID AND u.UNIT_NBR = ch.UNIT_NBR
    GROUP BY u.VEH_LIC_STATE_ID) WHERE r <= 25),
co AS (
  SELECT VEH_COLOR_ID FROM (
    SELECT VEH_COLOR_ID, rank() OVER (ORDER BY count(*) DESC) AS r
    FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM units) GROUP BY VEH_COLOR_ID)
  WHERE r <= 10),
m AS (
  SELECT u.VEH_MAKE_ID, count(*) AS n
  FROM primary_person p
  JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  JOIN charges ch ON ch.CRASH_ID = u.CRASH_ID AND ch.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM co)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM st)
    AND contains(ch.CHARGE, 'SPEED')
    AND p.DRVR_LIC_CLS_ID IS NOT NULL AND p.DRVR_LIC_CLS_ID NOT IN ('UNKNOWN', 'UNLICENSED', 'NA')
  GROUP BY u.VEH_MAKE_ID)
SELECT CAST(r AS INTEGER) AS RANK, VEH_MAKE_ID
FROM (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM m) WHERE r <= 5
"""
