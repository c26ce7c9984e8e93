"""What was known when: how published figures change as later extracts arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.time import utc_day, utc_micros
from crashlens.operators.versions import FIRST_EDITION, LAST_EDITION
from crashlens.plans.records import unit_history
from crashlens.plans.report import CORRECTED, build_results, deduplicate_inputs
from crashlens.schemas import REQUIRED_COLUMNS, UNIT_KEY
from crashlens.sinks import write_table


def casualty_revisions(units: DataFrame, months_later: Sequence[int] = (1, 3, 6, 12)) -> DataFrame:
    """Injuries and deaths of each crash month as they were known some months later, and as known now.

    Pairs whose date lies after the last extract are left out.  A version of
    a unit record counts at every date within its period of validity, so no
    date needs a pass of its own over the units.  Crashes without a time
    belong to no month.
    """
    last = units.agg(F.max(F.unix_micros("EXTRACT_TS"))).first()[0]
    history = unit_history(units.select(*UNIT_KEY, "EXTRACT_TS", "CRASH_TS", "TOT_INJRY_CNT", "DEATH_CNT"))
    versions = history.where("CRASH_TS IS NOT NULL").withColumn("CRASH_MONTH", F.trunc(utc_day("CRASH_TS"), "month"))
    total = lambda column, held: F.coalesce(F.sum(F.when(held, F.col(column))), F.lit(0)).cast("long")
    known = []
    for months in months_later:
        at = utc_micros(F.add_months("CRASH_MONTH", months))
        held = (F.unix_micros("VALID_FROM") < at) & (F.col("VALID_TO").isNull() | (F.unix_micros("VALID_TO") >= at))
        known.append(F.struct(F.lit(months).alias("MONTHS_LATER"), F.count_if(held).alias("UNITS"), total("TOT_INJRY_CNT", held).alias("INJURIES"), total("DEATH_CNT", held).alias("DEATHS")))
    current = F.col("VALID_TO").isNull()
    months = versions.groupBy("CRASH_MONTH").agg(
        F.array(*known).alias("known"), total("TOT_INJRY_CNT", current).alias("INJURIES_NOW"), total("DEATH_CNT", current).alias("DEATHS_NOW"),
    )
    rows = months.select("CRASH_MONTH", F.explode("known").alias("x"), "INJURIES_NOW", "DEATHS_NOW").select("CRASH_MONTH", "x.*", "INJURIES_NOW", "DEATHS_NOW")
    return rows.where(utc_micros(F.add_months("CRASH_MONTH", F.col("MONTHS_LATER"))) <= F.lit(last))


CASUALTY_REVISIONS_SQL = """
WITH versions AS (
  SELECT *, lead(EXTRACT_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY EXTRACT_TS) AS later,
         date_trunc('month', timezone('UTC', CRASH_TS)) AS crash_month
  FROM (SELECT DISTINCT * FROM units)),
dates AS (
  SELECT crash_month, months, timezone('UTC', CAST(crash_month AS TIMESTAMP) + to_months(months)) AS known_at
  FROM (SELECT DISTINCT crash_month FROM versions WHERE CRASH_TS IS NOT NULL), (VALUES (1), (3), (6), (12)) AS x(months))
SELECT CAST(crash_month AS DATE) AS CRASH_MONTH, CAST(months AS INTEGER) AS MONTHS_LATER,
       count(*) FILTER (EXTRACT_TS < known_at AND (later IS NULL OR later >= known_at)) AS UNITS,
       CAST(coalesce(sum(TOT_INJRY_CNT) FILTER (EXTRACT_TS < known_at AND (later IS NULL OR later >= known_at)), 0) AS BIGINT) AS INJURIES,
       CAST(coalesce(sum(DEATH_CNT) FILTER (EXTRACT_TS < known_at AND (later IS NULL OR later >= known_at)), 0) AS BIGINT) AS DEATHS,
       CAST(coalesce(sum(TOT_INJRY_CNT) FILTER (later IS NULL), 0) AS BIGINT) AS INJURIES_NOW,
       CAST(coalesce(sum(DEATH_CNT) FILTER (later IS NULL), 0) AS BIGINT) AS DEATHS_NOW
FROM dates JOIN versions USING (crash_month)
WHERE known_at <= (SELECT max(EXTRACT_TS) FROM units)
GROUP BY crash_month, months
"""


def stage_editions(tables: Mapping[str, DataFrame], days: Sequence[date], staging_dir: str) -> dict[str, DataFrame]:
    """The de-duplicated tables of the report as they stood at the start (UTC) of each of ``days``, in ascending order.

    All editions share one pass over each table.  A row is written once below
    ``staging_dir``, in the folder of the editions that hold it, with the
    columns that the analyses read.  Tables without an extract time are in
    every edition whole.
    """
    def numbered(table: DataFrame) -> DataFrame:
        if "EXTRACT_TS" not in table.columns:
            return table.withColumn(FIRST_EDITION, F.lit(0))
        passed = [(F.unix_micros("EXTRACT_TS") >= utc_micros(F.lit(day))).cast("int") for day in days]
        return table.withColumn(FIRST_EDITION, reduce(Column.__add__, passed)).where(F.col(FIRST_EDITION) < len(days))

    def stage(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, rows = item
        path, held = f"{staging_dir.rstrip('/')}/{name}", [FIRST_EDITION, LAST_EDITION]
        if LAST_EDITION not in rows.columns:
            rows = rows.withColumn(LAST_EDITION, F.lit(len(days) - 1))
        rows = rows.select(*(c for c in rows.columns if c in REQUIRED_COLUMNS[name]), *held)
        write_table(rows, path, "parquet", partition_by=held)
        return name, rows.sparkSession.read.schema(rows.schema).parquet(path)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(pool.map(stage, deduplicate_inputs({name: numbered(t) for name, t in tables.items()}, len(days)).items()))


def report_edition(staged: Mapping[str, DataFrame], edition: int) -> dict[str, DataFrame]:
    """The ten results of one edition, by its number, over tables from :func:`stage_editions`."""
    held = (F.col(FIRST_EDITION) <= edition) & (F.col(LAST_EDITION) >= edition)
    return build_results({name: t.where(held).drop(FIRST_EDITION, LAST_EDITION) for name, t in staged.items()}, CORRECTED, list(CORRECTED))


def result_changes(former: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """The result rows that only one of two editions has: ``ADDED`` or ``REMOVED``, with their values as text.

    A changed count is one row removed and one added.  NULL equals NULL.
    """
    rows = [
        df.select(F.lit(name).alias("OUTPUT_NAME"), F.array(*(F.col(c).cast("string") for c in df.columns)).alias("RESULT_ROW"), F.lit(is_new).alias("is_new"))
        for is_new, edition in ((False, former), (True, new)) for name, df in sorted(edition.items())
    ]
    held = reduce(DataFrame.unionByName, rows).groupBy("OUTPUT_NAME", "RESULT_ROW").agg(F.bool_or("is_new").alias("in_new"), F.bool_and("is_new").alias("only_new"))
    change = F.when(F.col("in_new"), "ADDED").otherwise("REMOVED")
    return held.where("in_new = only_new").select("OUTPUT_NAME", change.alias("CHANGE"), "RESULT_ROW")
