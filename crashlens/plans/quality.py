"""Data-quality checks: orphaned detail rows, repeated unit keys and columns that drift."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.time import utc_day
from crashlens.operators import salted_key_join
from crashlens.schemas import TABLES, UNIT_KEY


# Detail tables that point at a unit, in the order they are reported.
UNIT_DETAIL_TABLES = ("primary_person", "charges", "endorse", "restricts")


def orphaned_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of each detail table that point at no units row.

    A persons, charges, endorsement or restriction row is orphaned when no
    units row has its crash id and unit number; a row with a NULL key part
    never matches, so it is orphaned too.  A damages row is orphaned when
    no units row has its crash id.  Rows are returned unchanged.  The
    units side of each anti join is the distinct key set, so a key that
    repeats in units enters the join once, and hot keys of the detail
    table are salted across tasks.
    """
    units = tables["units"]
    out = {}
    for name in UNIT_DETAIL_TABLES:
        out[name] = salted_key_join(tables[name], units, UNIT_KEY, "left_anti")
    out["damages"] = salted_key_join(tables["damages"], units, ["CRASH_ID"], "left_anti")
    return out


def orphan_counts(orphans: Mapping[str, DataFrame]) -> DataFrame:
    """Orphaned rows per (table, crash id, unit number); NULL parts are groups."""
    parts = []
    for name, df in orphans.items():
        unit = F.col("UNIT_NBR") if "UNIT_NBR" in df.columns else F.lit(None).cast("int")
        parts.append(
            df.select("CRASH_ID", unit.alias("UNIT_NBR"))
            .groupBy("CRASH_ID", "UNIT_NBR")
            .agg(F.count(F.lit(1)).alias("ORPHAN_ROWS"))
            .select(F.lit(name).alias("TABLE_NAME"), "CRASH_ID", "UNIT_NBR", "ORPHAN_ROWS")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def orphan_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts of orphaned detail rows, computed directly from the tables."""
    return orphan_counts(orphaned_rows(tables))


ORPHAN_RECORDS_SQL = """
SELECT 'primary_person' AS TABLE_NAME, CRASH_ID, UNIT_NBR, CAST(count(*) AS BIGINT) AS ORPHAN_ROWS
FROM primary_person x WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR)
GROUP BY CRASH_ID, UNIT_NBR
UNION ALL
SELECT 'charges', CRASH_ID, UNIT_NBR, CAST(count(*) AS BIGINT)
FROM charges x WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR)
GROUP BY CRASH_ID, UNIT_NBR
UNION ALL
SELECT 'endorse', CRASH_ID, UNIT_NBR, CAST(count(*) AS BIGINT)
FROM endorse x WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR)
GROUP BY CRASH_ID, UNIT_NBR
UNION ALL
SELECT 'restricts', CRASH_ID, UNIT_NBR, CAST(count(*) AS BIGINT)
FROM restricts x WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR)
GROUP BY CRASH_ID, UNIT_NBR
UNION ALL
SELECT 'damages', CRASH_ID, CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT)
FROM damages x WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = x.CRASH_ID)
GROUP BY CRASH_ID
"""


def unit_key_conflicts(units: DataFrame) -> DataFrame:
    """Unit keys delivered more than once: repeats versus conflicting versions.

    Rows are first collapsed to distinct versions with their multiplicity
    (map-side, so heavily repeated rows shrink before the shuffle), then
    summarised per key.  ``CHANGED_MAKE`` treats NULL as a make of its own.
    """
    versions = units.groupBy(*units.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*UNIT_KEY).agg(
        F.sum("_n").alias("ROW_COUNT"),
        F.count(F.lit(1)).alias("VERSIONS"),
        F.min("EXTRACT_TS").alias("FIRST_EXTRACT_TS"),
        F.max("EXTRACT_TS").alias("LAST_EXTRACT_TS"),
        F.count_distinct("VEH_MAKE_ID").alias("_makes"),
        F.max(F.col("VEH_MAKE_ID").isNull().cast("int")).alias("_null_make"),
    )
    return per_key.where(F.col("ROW_COUNT") > 1).select(
        *UNIT_KEY,
        F.col("ROW_COUNT").cast("bigint").alias("ROW_COUNT"),
        "VERSIONS",
        "FIRST_EXTRACT_TS",
        "LAST_EXTRACT_TS",
        ((F.col("_makes") + F.col("_null_make")) > 1).alias("CHANGED_MAKE"),
    )


UNIT_KEY_CONFLICTS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CAST(sum(n) AS BIGINT) AS ROW_COUNT, CAST(count(*) AS BIGINT) AS VERSIONS,
       min(EXTRACT_TS) AS FIRST_EXTRACT_TS, max(EXTRACT_TS) AS LAST_EXTRACT_TS,
       count(DISTINCT VEH_MAKE_ID) + max(CASE WHEN VEH_MAKE_ID IS NULL THEN 1 ELSE 0 END) > 1 AS CHANGED_MAKE
FROM (SELECT *, count(*) AS n FROM units GROUP BY ALL)
GROUP BY CRASH_ID, UNIT_NBR HAVING sum(n) > 1
"""


def _cell(number: int, field: T.StructField) -> Column:
    """A column's value, equal for equal values: whole numbers and times by instant as ``number``, all others as ``text``."""
    value, whole, text = F.col(field.name), F.lit(None).cast("long"), F.lit(None).cast("string")
    if isinstance(field.dataType, T.TimestampType):
        whole = F.unix_micros(value)
    elif isinstance(field.dataType, T.IntegralType):
        whole = value.cast("long")
    elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        text = F.when(value == 0, F.lit(0.0)).otherwise(value).cast("string")  # zero has no sign
    else:
        text = value.cast("string")
    return F.struct(F.lit(number).alias("column"), whole.alias("number"), text.alias("text"))


def column_drift(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values and new values of every column in every extract month.

    A value is new in the first month that has it.  Tables without an
    extract time have one entry per column, without a month.  Values are
    counted in every task before the shuffle, so frequent ones cost little.
    Rare ones, such as keys and times, travel as numbers and with the number
    of their column, which is shorter than text.
    """
    drift = []
    for name, table in tables.items():
        month = F.trunc(utc_day("EXTRACT_TS"), "month") if "EXTRACT_TS" in table.columns else F.lit(None).cast("date")
        cells = F.inline(F.array(*(_cell(n, field) for n, field in enumerate(table.schema.fields))))
        held = table.select(month.alias("EXTRACT_MONTH"), cells).groupBy("column", "number", "text", "EXTRACT_MONTH").agg(F.count("*").alias("rows"))
        first = F.min("EXTRACT_MONTH").over(Window.partitionBy("column", "number", "text"))
        is_null = F.col("number").isNull() & F.col("text").isNull()
        is_new = ~is_null & F.col("EXTRACT_MONTH").eqNullSafe(F.col("first"))
        column_name = F.get(F.array(*map(F.lit, table.columns)), "column").alias("COLUMN_NAME")
        drift.append(held.withColumn("first", first).groupBy(F.lit(name).alias("TABLE_NAME"), column_name, "EXTRACT_MONTH").agg(
            F.sum("rows").alias("ROW_COUNT"), F.coalesce(F.sum(F.when(is_null, F.col("rows"))), F.lit(0)).alias("NULL_COUNT"),
            F.count_if(~is_null).alias("DISTINCT_VALUES"), F.count_if(is_new).alias("NEW_VALUES"),
        ))
    return reduce(DataFrame.unionByName, drift)


def _column_sql(table: str, column: str, dated: bool) -> str:
    month = "CAST(date_trunc('month', timezone('UTC', EXTRACT_TS)) AS DATE)" if dated else "CAST(NULL AS DATE)"
    return f"""SELECT '{table}' AS TABLE_NAME, '{column}' AS COLUMN_NAME, EXTRACT_MONTH, count(*) AS ROW_COUNT,
  count(*) - count(value) AS NULL_COUNT, count(DISTINCT value) AS DISTINCT_VALUES,
  count(DISTINCT value) FILTER (EXTRACT_MONTH IS NOT DISTINCT FROM first) AS NEW_VALUES
FROM (SELECT *, min(EXTRACT_MONTH) OVER (PARTITION BY value) AS first FROM (SELECT {column} AS value, {month} AS EXTRACT_MONTH FROM {table}))
GROUP BY EXTRACT_MONTH"""


COLUMN_DRIFT_SQL = "\nUNION ALL\n".join(
    _column_sql(table, column, "EXTRACT_TS" in schema.fieldNames()) for table, schema in TABLES.items() for column in schema.fieldNames()
)
