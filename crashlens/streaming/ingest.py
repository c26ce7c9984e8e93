"""Continuous ingest of arriving unit extracts.

Extract files land in a folder in ``EXTRACT_TS`` order.  Both jobs read
that folder as a file stream with a declared schema, keep their progress
in a checkpoint folder, and can be stopped and restarted at any point:
Spark replays an unfinished micro-batch, and both sinks make a replay
harmless.

Re-delivered rows are exact copies, ``EXTRACT_TS`` included.  An extract may
arrive at any time after newer ones, so nothing is dropped for being late.
Repeats are found in the stored rows of the same 30 days of extracts; the streams
themselves keep no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators import latest_versions
from crashlens.schemas import UNIT_KEY, UNITS
from crashlens.streaming.versioned import completed_versions, read_batches, store_new_rows, version_path, write_version

#: Rows of ``units`` that are equal in these columns are copies of each other.
UNIT_VERSION = [*UNIT_KEY, "EXTRACT_TS"]


def read_arrivals(
    spark: SparkSession,
    source_dir: str,
    schema=UNITS,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_dir``.

    A micro-batch takes up to so many files or bytes (set one of the two), or
    else all that has arrived.  Each has a fixed cost, so where extracts come
    in many small files, a limit in bytes keeps the number of batches low.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(source_dir)


def _start(writer, available_now: bool, processing_time: str | None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def ingest_units(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append arriving units rows to a table, dropping rows already ingested.

    A row equal to one ingested before, in this or an earlier micro-batch, is
    dropped (see :func:`~crashlens.streaming.versioned.store_new_rows`).  Each
    batch has its own folder, which a batch that runs again replaces, so a
    restart neither loses nor repeats rows.  Read the table with
    :func:`ingested_units`.  With ``available_now`` the query processes what
    has arrived and stops; otherwise it keeps running on ``processing_time``.
    """
    arrivals = read_arrivals(spark, source_dir, UNITS, max_files_per_trigger, max_bytes_per_trigger)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        store_new_rows(spark, batch, target_dir, batch_id, UNIT_VERSION)

    writer = arrivals.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now, processing_time).start()


def ingested_units(spark: SparkSession, target_dir: str) -> DataFrame:
    """The table written by :func:`ingest_units`: every distinct row once."""
    return read_batches(spark, target_dir, UNITS)


def merge_batch_into_current(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add one batch of units rows to the current-state table.

    The batch's own latest rows are written as plain Parquet to a folder
    named by batch id, which a replayed batch writes again.  Which row is a
    unit's current one is decided on reading.
    """
    latest = latest_versions(batch.select(*UNITS.fieldNames()), UNIT_KEY, "EXTRACT_TS")
    write_version(latest, f"{table_dir}/delta", batch_id)


def merge_units(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a current-state units table, one row per unit key, as extracts arrive.

    Each micro-batch is merged by :func:`merge_batch_into_current`; read the
    table with :func:`current_units`.
    """
    arrivals = read_arrivals(spark, source_dir, UNITS, max_files_per_trigger, max_bytes_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch_into_current(spark, batch, table_dir, batch_id)

    writer = arrivals.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now, processing_time).start()


def current_units(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-state units table written by :func:`merge_units`: one row per unit key.

    The row with the greatest ``EXTRACT_TS`` wins (equal ``EXTRACT_TS`` means
    an equal row), so late re-deliveries of old versions change nothing.
    Snapshots below ``base``, which older tables have, are read as well: their
    earlier batches may have been deleted.
    """
    folders = f"{table_dir}/base", f"{table_dir}/delta"
    paths = [version_path(folder, v) for folder in folders for v in completed_versions(spark, folder)]
    if not paths:
        return spark.createDataFrame([], UNITS)
    return latest_versions(spark.read.schema(UNITS).parquet(*paths), UNIT_KEY, "EXTRACT_TS")
