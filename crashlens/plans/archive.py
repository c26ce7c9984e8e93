"""All crash tables stored by the month of the crash."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.time import utc_day
from crashlens.plans.outcomes import UNLINKED_CRASH
from crashlens.schemas import TABLES

MONTH = "CRASH_MONTH"


def _is_crash(crash_id: str = "CRASH_ID") -> Column:
    return F.col(crash_id).isNotNull() & (F.col(crash_id) != UNLINKED_CRASH)


def with_crash_month(table: DataFrame, units: DataFrame) -> DataFrame:
    """``table`` with the first day of the UTC month of each row's crash.

    A crash happened at the earliest time that its units name.  Rows without
    a crash, or of one without a time, have no month; the catch-all id never
    enters the join.
    """
    times = units.where(_is_crash()).groupBy("CRASH_ID").agg(F.min("CRASH_TS").alias("CRASH_TS"))
    months = times.select("CRASH_ID", F.trunc(utc_day("CRASH_TS"), "month").alias(MONTH))
    others = table.where(~_is_crash()).withColumn(MONTH, F.lit(None).cast("date"))
    return table.where(_is_crash()).join(months, "CRASH_ID", "left").select(*table.columns, MONTH).unionByName(others)


def read_archived(spark: SparkSession, archive_dir: str, name: str, since: date | None = None, until: date | None = None) -> DataFrame:
    """A table of the archive with its ``CRASH_MONTH``, or only the months from ``since`` to ``until``, inclusive.

    Only the folders of those months are read.
    """
    schema = T.StructType([*TABLES[name].fields, T.StructField(MONTH, T.DateType())])
    rows = spark.read.schema(schema).parquet(f"{archive_dir.rstrip('/')}/{name}")
    if since:
        rows = rows.where(F.col(MONTH) >= F.lit(since))
    return rows.where(F.col(MONTH) <= F.lit(until)) if until else rows


def archive_tables(spark: SparkSession, tables: Mapping[str, DataFrame], archive_dir: str) -> DataFrame:
    """Write each table by crash month, replacing an earlier archive, and list the rows and crashes of every month.

    Before writing, rows of one month are brought together, and those of a
    large month are split over several tasks and files.
    """
    held = []
    for name, table in tables.items():
        placed = with_crash_month(table, tables["units"]).hint("rebalance", MONTH)
        placed.write.mode("overwrite").partitionBy(MONTH).parquet(f"{archive_dir.rstrip('/')}/{name}")
        crashes = F.count_distinct(F.when(_is_crash(), F.col("CRASH_ID")))
        counts = read_archived(spark, archive_dir, name).groupBy(MONTH).agg(F.count("*").alias("ROW_COUNT"), crashes.alias("CRASHES"))
        held.append(counts.select(F.lit(name).alias("TABLE_NAME"), MONTH, "ROW_COUNT", "CRASHES"))
    return reduce(DataFrame.unionByName, held)


CRASH_ARCHIVE_SQL = f"""
WITH months AS (
  SELECT CRASH_ID, CAST(date_trunc('month', timezone('UTC', min(CRASH_TS))) AS DATE) AS CRASH_MONTH
  FROM units WHERE CRASH_ID != {UNLINKED_CRASH} GROUP BY CRASH_ID),
held AS ({" UNION ALL ".join(f"SELECT '{t}' AS TABLE_NAME, CRASH_ID FROM {t}" for t in TABLES)})
SELECT TABLE_NAME, CRASH_MONTH, count(*) AS ROW_COUNT, count(DISTINCT nullif(CRASH_ID, {UNLINKED_CRASH})) AS CRASHES
FROM held LEFT JOIN months USING (CRASH_ID) GROUP BY TABLE_NAME, CRASH_MONTH
"""
