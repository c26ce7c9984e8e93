"""Tables kept as one plain Parquet folder for each micro-batch.

Micro-batch 12 writes ``<table>/v=000000000012``.  Spark marks a completed
write with a ``_SUCCESS`` file and readers take completed folders only, so
they never see half a batch.  A batch that runs again after a failure writes
its folder again.  Nothing is rewritten or removed later on.

A table either holds its whole state in every folder (:func:`read_current`)
or only what each batch added (:func:`read_batches`).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v=(\d+)$")
_PERIOD = "EXTRACT_PERIOD"
_STORED, _PIECE = "IS_STORED", "PIECE_OF_PERIOD"
_ROWS_A_TASK = 250_000


def completed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids below ``table_dir`` whose write completed, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:012d}"


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table (replayable)."""
    path = version_path(table_dir, version)
    df.write.mode("overwrite").parquet(path)
    return path


def _read(spark: SparkSession, table_dir: str, schema: T.StructType, versions: Sequence[int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", table_dir)
    return reader.parquet(*(version_path(table_dir, v) for v in versions)).select(schema.fieldNames())


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of all completed batches (below ``before`` if given)."""
    versions = [v for v in completed_versions(spark, table_dir) if before is None or v < before]
    return _read(spark, table_dir, schema, versions)


def read_current(
    spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The highest completed version (below ``before`` if given); empty if none."""
    versions = [v for v in completed_versions(spark, table_dir) if before is None or v < before]
    return _read(spark, table_dir, schema, versions[-1:])


def _read_periods(spark: SparkSession, table_dir: str, schema: T.StructType, before: int, periods: Sequence[str]) -> DataFrame:
    """The rows that batches below ``before`` stored for ``periods``; folders of others are not even listed."""
    versions = {f"v={v:012d}" for v in completed_versions(spark, table_dir) if v < before}
    paths = []
    if versions and periods:
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/v=*/{_PERIOD}={{{','.join(periods)}}}")
        found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(root)
        paths = [f.getPath().toString() for f in found or [] if f.getPath().getParent().getName() in versions]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def store_new_rows(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: int, key: Sequence[str]) -> DataFrame:
    """Add the rows of a batch whose ``key`` no earlier batch brought, and return them.

    NULL equals NULL in the key, which includes ``EXTRACT_TS``.  Stored rows
    are kept apart by the 30 days of their extract, and a batch is compared
    with those of its own periods only.  So the work follows the batch and not
    the history, however late an extract arrives, and no stream state is
    needed.  One shuffle by period finds the repeats and leaves about one
    file for each, however many tasks it takes; periods with very many rows
    are dealt over several tasks.
    """
    # Counted from 1970, so that neither the session's time zone nor calendar matters.
    period = F.coalesce(F.floor(F.unix_micros("EXTRACT_TS") / F.lit(30 * 86_400_000_000)).cast("string"), F.lit("none"))
    sizes = dict(batch.groupBy(period).count().collect())  # about twelve a year
    pieces = F.lit(1)
    for name, n in sizes.items():
        if n > _ROWS_A_TASK:
            pieces = F.when(period == name, n // _ROWS_A_TASK + 1).otherwise(pieces)
    stored = _read_periods(spark, table_dir, batch.schema, batch_id, list(sizes)).select(*key, F.lit(True).alias(_STORED))
    rows = batch.withColumn(_STORED, F.lit(False)).unionByName(stored, allowMissingColumns=True)
    rows = rows.withColumns({_PERIOD: period, _PIECE: F.pmod(F.hash(*key), pieces)}).repartition(_PERIOD, _PIECE)
    firsts = [F.first(c).alias(c) for c in batch.columns if c not in key]
    fresh = rows.groupBy(_PERIOD, _PIECE, *key).agg(F.max(_STORED).alias(_STORED), *firsts).where(~F.col(_STORED))
    path = version_path(table_dir, batch_id)
    fresh.select(*batch.columns, _PERIOD).write.partitionBy(_PERIOD).mode("overwrite").parquet(path)
    return _read(spark, table_dir, batch.schema, [batch_id])
