"""Whole-record jobs: unit histories, uniform labels and case files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.versions import latest_versions
from crashlens.schemas import UNIT_KEY, UNITS
from crashlens.sinks import write_table


def unit_history(units: DataFrame) -> DataFrame:
    """One row per version of a unit record, with the period in which it was the known one.

    An extract that differs from the one before in any column but
    ``EXTRACT_TS`` opens a new version, also when it brings earlier values
    back; NULL equals NULL.  A version holds from ``VALID_FROM`` up to, but
    not including, ``VALID_TO``, which is NULL for the last one.

    Repeated deliveries are dropped in every task before the one shuffle, so
    a group holds at most one row for each extract of its unit.
    """
    rest = [c for c in units.columns if c not in (*UNIT_KEY, "EXTRACT_TS")]
    record = F.struct(F.col("EXTRACT_TS").alias("since"), F.struct(*rest).alias("values"))
    extracts = units.groupBy(*UNIT_KEY).agg(F.sort_array(F.collect_set(record)).alias("extracts"))
    opens = lambda x, i: (i == 0) | ~x["values"].eqNullSafe(F.get("extracts", i - 1)["values"])
    versions = extracts.select(*UNIT_KEY, F.filter("extracts", opens).alias("versions"))
    each = versions.select(*UNIT_KEY, "versions", F.posexplode("versions").alias("at", "own"))
    return each.select(
        *UNIT_KEY, *(F.col(f"own.values.{c}").alias(c) for c in rest), (F.col("at") + 1).alias("VERSION"),
        F.col("own.since").alias("VALID_FROM"), F.get("versions", F.col("at") + 1)["since"].alias("VALID_TO"),
    )


def units_as_known(history: DataFrame, at: datetime | Column) -> DataFrame:
    """The unit records of a :func:`unit_history` as they were known at a point in time."""
    at = at if isinstance(at, Column) else F.lit(at)
    return history.where((F.col("VALID_FROM") <= at) & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") > at)))


_VALUES = [f.name for f in UNITS.fields if f.name not in (*UNIT_KEY, "EXTRACT_TS")]

UNIT_HISTORY_SQL = f"""
WITH extracts AS (SELECT DISTINCT * FROM units),
seen AS (
  SELECT *, row({", ".join(_VALUES)}) AS own, lag(row({", ".join(_VALUES)})) OVER w AS earlier, row_number() OVER w AS n
  FROM extracts WINDOW w AS (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY EXTRACT_TS))
SELECT CRASH_ID, UNIT_NBR, {", ".join(_VALUES)}, CAST(row_number() OVER v AS INTEGER) AS VERSION,
       EXTRACT_TS AS VALID_FROM, lead(EXTRACT_TS) OVER v AS VALID_TO
FROM seen WHERE n = 1 OR own IS DISTINCT FROM earlier
WINDOW v AS (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY EXTRACT_TS)
"""


_SPACE = r"\p{IsWhite_Space}+"


def standard_label(label: Column) -> Column:
    """A label without outer white space, with single spaces inside, in upper case.

    White space is Unicode's.  The root collation makes the upper case
    independent of the language that the JVM runs in.
    """
    trimmed = F.regexp_replace(label, rf"\A{_SPACE}|{_SPACE}\z", "")
    upper = F.upper(F.collate(F.regexp_replace(trimmed, _SPACE, " "), "UNICODE"))
    return F.collate(upper, "UTF8_BINARY")


def label_columns(table: DataFrame) -> list[str]:
    """The columns of a crash table that hold labels."""
    return [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType) and f.name.endswith("_ID")]


def with_standard_labels(table: DataFrame) -> DataFrame:
    """``table`` with every label in its standard form and all other columns as they are."""
    return table.withColumns({c: standard_label(F.col(c)) for c in label_columns(table)})


def label_mapping(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct label of each label column, its standard form and how many rows hold it."""
    counted = []
    for name, table in tables.items():
        if labels := label_columns(table):
            pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).alias("LABEL")) for c in labels)))
            held = table.select(pairs.alias("x")).select("x.*").where("LABEL IS NOT NULL")
            counted.append(held.groupBy("COLUMN_NAME", "LABEL").agg(F.count("*").alias("ROW_COUNT")).withColumn("TABLE_NAME", F.lit(name)))
    return reduce(DataFrame.unionByName, counted).select("TABLE_NAME", "COLUMN_NAME", "LABEL", standard_label(F.col("LABEL")).alias("STANDARD_LABEL"), "ROW_COUNT")


def standardise_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table with standard labels to ``<out_dir>/<name>`` and return the :func:`label_mapping`."""
    for name, table in tables.items():
        write_table(with_standard_labels(table), f"{out_dir.rstrip('/')}/{name}", "parquet")
    return label_mapping(tables)


_LABELS = {
    "units": [f.name for f in UNITS.fields if isinstance(f.dataType, T.StringType) and f.name.endswith("_ID")],
    "primary_person": ["PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID"],
    "endorse": ["DRVR_LIC_ENDORS_ID"],
    "restricts": ["DRVR_LIC_RESTRIC_ID"],
}
_SPACES = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

STANDARDISED_TABLES_SQL = f"""
WITH held AS ({" UNION ALL ".join(f"SELECT '{t}' AS TABLE_NAME, '{c}' AS COLUMN_NAME, {c} AS LABEL FROM {t}" for t, columns in _LABELS.items() for c in columns)})
SELECT TABLE_NAME, COLUMN_NAME, LABEL,
       upper(regexp_replace(regexp_replace(LABEL, '^{_SPACES}|{_SPACES}$', '', 'g'), '{_SPACES}', ' ', 'g')) AS STANDARD_LABEL,
       count(*) AS ROW_COUNT
FROM held WHERE LABEL IS NOT NULL GROUP BY ALL
"""


def unit_case_files(units: DataFrame, persons: DataFrame, charges: DataFrame, endorse: DataFrame, restricts: DataFrame) -> DataFrame:
    """One nested row per unit: its current record, and its people, charges and licence notes.

    Each list holds distinct entries in ascending order, NULL first, and is
    empty where nothing is recorded.  All five inputs are reduced to one row
    per unit before they meet, so the joins multiply nothing and need no
    shuffle beyond that of the reductions.
    """
    current = latest_versions(units.select(*UNIT_KEY, "EXTRACT_TS", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "CRASH_TS")).drop("EXTRACT_TS")
    lists = {
        "PERSONS": (persons, F.struct("PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID")),
        "CHARGES": (charges, F.struct("PRSN_NBR", "CHARGE", "CITATION_NBR")),
        "ENDORSEMENTS": (endorse, F.col("DRVR_LIC_ENDORS_ID")),
        "RESTRICTIONS": (restricts, F.col("DRVR_LIC_RESTRIC_ID")),
    }
    files = current
    for name, (table, entry) in lists.items():
        files = files.join(table.groupBy(*UNIT_KEY).agg(F.sort_array(F.collect_set(entry)).alias(name)), UNIT_KEY, "left")
    return files.select(*current.columns, *(F.coalesce(name, F.array().cast(files.schema[name].dataType)).alias(name) for name in lists))


def _entries_sql(name: str, table: str, *fields: str) -> str:
    entry = fields[0] if len(fields) == 1 else "{" + ", ".join(f"'{f}': {f}" for f in fields) + "}"
    kept = f"WHERE {entry} IS NOT NULL" if len(fields) == 1 else ""
    return f"""{name} AS (SELECT CRASH_ID, UNIT_NBR, list({entry} ORDER BY {", ".join(f"{f} NULLS FIRST" for f in fields)}) AS entries
  FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, {", ".join(fields)} FROM {table} {kept}) GROUP BY CRASH_ID, UNIT_NBR)"""


UNIT_CASE_FILES_SQL = f"""
WITH {_entries_sql("p", "primary_person", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID")},
{_entries_sql("c", "charges", "PRSN_NBR", "CHARGE", "CITATION_NBR")},
{_entries_sql("e", "endorse", "DRVR_LIC_ENDORS_ID")},
{_entries_sql("r", "restricts", "DRVR_LIC_RESTRIC_ID")},
u AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR) CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID, CRASH_TS
  FROM units ORDER BY CRASH_ID, UNIT_NBR, EXTRACT_TS DESC)
SELECT u.*, coalesce(p.entries, []) AS PERSONS, coalesce(c.entries, []) AS CHARGES,
       coalesce(e.entries, []) AS ENDORSEMENTS, coalesce(r.entries, []) AS RESTRICTIONS
FROM u LEFT JOIN p USING (CRASH_ID, UNIT_NBR) LEFT JOIN c USING (CRASH_ID, UNIT_NBR)
LEFT JOIN e USING (CRASH_ID, UNIT_NBR) LEFT JOIN r USING (CRASH_ID, UNIT_NBR)
"""
