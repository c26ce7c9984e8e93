"""Records for readers outside: coarsened persons and charge sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.skew import with_match_flag
from crashlens.schemas import UNIT_KEY
from crashlens.session import work_path

PERSON = [*UNIT_KEY, "PRSN_NBR"]
TRAITS = ["AGE_GROUP", "ZIP_AREA", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID"]
RELEASED = [*TRAITS, "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID"]


def _with_rarity(rows: DataFrame, least: int) -> DataFrame:
    """``rows`` with a column ``RARE``: whether fewer than ``least`` persons share the traits."""
    path = work_path(rows.sparkSession, "persons")
    rows.withColumn("SHARED", F.to_json(F.struct(*TRAITS))).write.parquet(path)  # one key that is never NULL
    rows = rows.sparkSession.read.parquet(path)
    few = rows.select("SHARED", *PERSON).distinct().groupBy("SHARED").count().where(F.col("count") < least)
    return with_match_flag(rows, few, ["SHARED"], "RARE").drop("SHARED")


def public_persons(persons: DataFrame, least: int = 5) -> tuple[DataFrame, DataFrame]:
    """The person records fit for release, and the rows withheld.

    Ages are cut to decades and postcodes to three digits.  Rows whose
    traits fewer than ``least`` persons share lose their postcode area, and
    are withheld if their traits then are still too rare among such rows.
    Rows equal in person and all released values count once.  Released rows
    do not carry the person's keys.
    """
    zip_code = F.regexp_replace("DRVR_ZIP", r"\A\p{IsWhite_Space}+", "")
    area = F.regexp_extract(zip_code, r"\A([0-9]{3})", 1)
    rows = persons.select(
        *PERSON, (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("AGE_GROUP"),
        F.when(area != "", area).alias("ZIP_AREA"), *RELEASED[2:],
    ).distinct()
    rows = _with_rarity(rows, least)
    coarser = _with_rarity(rows.where("RARE").drop("RARE").withColumn("ZIP_AREA", F.lit("***")), least)
    released = rows.where("NOT RARE").select(RELEASED).unionByName(coarser.where("NOT RARE").select(RELEASED))
    return released, coarser.where("RARE").drop("RARE")


_SPACES = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

PUBLIC_PERSONS_SQL = rf"""
WITH coarse AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, CAST(floor(PRSN_AGE / 10) * 10 AS INTEGER) AS AGE_GROUP,
         nullif(regexp_extract(regexp_replace(DRVR_ZIP, '^{_SPACES}', ''), '^[0-9][0-9][0-9]'), '') AS ZIP_AREA,
         PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_TYPE_ID, PRSN_INJRY_SEV_ID FROM primary_person),
first AS (
  SELECT *, count(DISTINCT {{'c': CRASH_ID, 'u': UNIT_NBR, 'p': PRSN_NBR}}) OVER (PARTITION BY AGE_GROUP, ZIP_AREA, PRSN_GNDR_ID, PRSN_ETHNICITY_ID) AS n FROM coarse),
second AS (
  SELECT * REPLACE ('***' AS ZIP_AREA, count(DISTINCT {{'c': CRASH_ID, 'u': UNIT_NBR, 'p': PRSN_NBR}}) OVER (PARTITION BY AGE_GROUP, PRSN_GNDR_ID, PRSN_ETHNICITY_ID) AS n)
  FROM first WHERE n < 5)
SELECT {", ".join(RELEASED)} FROM first WHERE n >= 5 UNION ALL SELECT {", ".join(RELEASED)} FROM second WHERE n >= 5
"""


def charge_sheets(charges: DataFrame) -> DataFrame:
    """One sheet per charged person: citation number, tab and charge on each line, in order of code points.

    Entries that repeat are listed once; NULL is written as empty text.
    """
    entry = F.concat(F.coalesce("CITATION_NBR", F.lit("")), F.lit("\t"), F.coalesce("CHARGE", F.lit("")))
    entries = charges.groupBy(*PERSON).agg(F.sort_array(F.collect_set(entry)).alias("entries"))
    return entries.select(*PERSON, F.size("entries").cast("long").alias("CHARGES"), F.array_join("entries", "\n").alias("SHEET"))


CHARGE_SHEETS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS CHARGES, string_agg(entry, chr(10) ORDER BY entry) AS SHEET
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, coalesce(CITATION_NBR, '') || chr(9) || coalesce(CHARGE, '') AS entry FROM charges)
GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
"""
