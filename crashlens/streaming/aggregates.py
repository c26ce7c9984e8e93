"""Results maintained as extracts stream in.

Each micro-batch stores the rows that no earlier one brought, adds their
sums to the result of the batch before, and writes the whole (small) result
as a new version (see :mod:`crashlens.streaming.versioned`).  A batch that runs
again starts from the same earlier result, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import mentions_speed
from crashlens.functions.time import utc_day
from crashlens.operators import latest_versions
from crashlens.schemas import CHARGES, UNIT_KEY, UNITS
from crashlens.streaming.ingest import UNIT_VERSION, _start, read_arrivals
from crashlens.streaming.versioned import read_current, store_new_rows, write_version

DAILY_CASUALTIES = T.StructType(
    [
        T.StructField("CRASH_DAY", T.DateType(), True),
        T.StructField("VEH_LIC_STATE_ID", T.StringType(), True),
        T.StructField("UNIT_ROWS", T.LongType(), True),
        T.StructField("INJURIES", T.LongType(), True),
        T.StructField("DEATHS", T.LongType(), True),
    ]
)

SPEEDING_BY_MAKE = T.StructType(
    [
        T.StructField("VEH_MAKE_ID", T.StringType(), True),
        T.StructField("SPEEDING_CHARGES", T.LongType(), True),
    ]
)


def _add_to_result(fresh: DataFrame, table_dir: str, batch_id: int, schema: T.StructType, group: list[str]) -> None:
    """Write the result of the batch before plus the sums of ``fresh`` as the next version."""
    spark = fresh.sparkSession
    both = read_current(spark, table_dir, schema, before=batch_id).unionByName(fresh)
    sums = [F.sum(c).alias(c) for c in schema.fieldNames() if c not in group]
    write_version(both.groupBy(*group).agg(*sums), table_dir, batch_id)


def daily_casualties_by_state(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Injuries and deaths per crash day and plate state, as unit extracts arrive.

    Rows equal in every column count once; rows without a crash time are
    left out.  A row arriving months after its crash still counts on its
    crash day.
    """
    arrivals = read_arrivals(spark, source_dir, UNITS, max_files_per_trigger, max_bytes_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("CRASH_TS IS NOT NULL").select(*UNIT_VERSION, "CRASH_TS", "VEH_LIC_STATE_ID", "TOT_INJRY_CNT", "DEATH_CNT")
        fresh = store_new_rows(spark, rows, f"{table_dir}/rows", batch_id, UNIT_VERSION)
        daily = fresh.select(
            utc_day("CRASH_TS").alias("CRASH_DAY"), "VEH_LIC_STATE_ID", F.lit(1).cast("long").alias("UNIT_ROWS"),
            F.coalesce("TOT_INJRY_CNT", F.lit(0)).cast("long").alias("INJURIES"), F.coalesce("DEATH_CNT", F.lit(0)).cast("long").alias("DEATHS"),
        )
        _add_to_result(daily, table_dir, batch_id, DAILY_CASUALTIES, ["CRASH_DAY", "VEH_LIC_STATE_ID"])

    writer = arrivals.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now, processing_time).start()


def write_unit_makes(units: DataFrame, path: str) -> DataFrame:
    """Write the make of each unit's latest version, once, for stream lookups."""
    latest = latest_versions(units.select(*UNIT_KEY, "EXTRACT_TS", "VEH_MAKE_ID")).drop("EXTRACT_TS")
    latest.write.mode("overwrite").parquet(path)
    return units.sparkSession.read.parquet(path)


def speeding_charges_by_make(
    spark: SparkSession,
    charges_dir: str,
    unit_makes: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of speeding charges per make of the charged unit.

    ``unit_makes`` holds one row per unit key with the make of its latest
    version (see :func:`write_unit_makes`); it is read from a written table
    rather than recomputed from the raw units for every micro-batch.  A
    charge counts once however often an equal row arrives; NULL keys never
    match a unit.
    """
    arrivals = read_arrivals(spark, charges_dir, CHARGES, max_files_per_trigger, max_bytes_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = store_new_rows(spark, batch.where(mentions_speed()), f"{table_dir}/rows", batch_id, CHARGES.fieldNames())
        per_make = fresh.join(unit_makes, UNIT_KEY).select("VEH_MAKE_ID", F.lit(1).cast("long").alias("SPEEDING_CHARGES"))
        _add_to_result(per_make, table_dir, batch_id, SPEEDING_BY_MAKE, ["VEH_MAKE_ID"])

    writer = arrivals.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now, processing_time).start()


def current_result(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The latest completed version of a result table maintained by these jobs."""
    return read_current(spark, table_dir, schema)
