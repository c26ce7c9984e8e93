"""Writers for the four output formats and the publishing of named results.

All writers replace the target folder's contents.  CSV gets a header line
and the package's CSV dialect, JSON is written as JSON Lines with
microsecond timestamps, so that reading a folder back with the declared
types returns every value unchanged (NULL stays NULL, white space and
leading zeros are kept).
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.csv import CSV_DIALECT, LONE_NULL, count_csv_rows, escape_lone_column, read_csv_typed

FORMATS = ("csv", "parquet", "orc", "json")

log = logging.getLogger(__name__)


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_DIALECT).option("header", "true")
        if len(df.columns) == 1:
            w = w.option("nullValue", LONE_NULL)
    elif fmt == "json":
        w = w.option("timestampFormat", CSV_DIALECT["timestampFormat"]).option("ignoreNullFields", "true")
    return w


def write_table(df: DataFrame, path: str, fmt: str, single_file: bool = False, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` to the folder ``path`` in ``fmt``, replacing its contents.

    Returns the number of rows written, counted while writing (an
    observation on the write itself, not a second pass).  The observation
    sits directly above the write, in the job's final stage: Spark applies
    the updates of final-stage tasks once per partition, so task retries
    and recomputed stages after a lost executor cannot inflate the count.
    ``single_file`` shuffles the rows into one partition first so the
    folder holds one part file; that suits small results, while large
    tables keep their parallelism.  Rows are kept in a folder for each value
    of the columns in ``partition_by``.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    if single_file:
        df = df.repartition(1)
    if fmt == "csv":
        df = escape_lone_column(df)
    obs = Observation()
    _writer(df.observe(obs, F.count(F.lit(1)).alias("rows")), fmt).save(path, partitionBy=list(partition_by) or None)
    return int(obs.get["rows"])


def read_written(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_table` back with declared types."""
    if fmt == "csv":
        return read_csv_typed(spark, path, schema, multi_line=True)
    if fmt == "json":
        return (
            spark.read.schema(schema)
            .option("timestampFormat", CSV_DIALECT["timestampFormat"])
            .json(path)
        )
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


@dataclass(frozen=True)
class PublishTarget:
    output_name: str
    path: str
    format: str
    single_file: bool = True


def validate_targets(targets: Mapping[str, object], results: Collection[str] | None = None) -> list[PublishTarget]:
    """Check a whole target configuration before anything is written.

    ``targets`` holds ``output_dir`` and, per output name, a mapping with
    ``file_name`` (the folder name below ``output_dir``) and optionally
    ``format`` (lower-case ``csv``, ``parquet``, ``orc`` or ``json``;
    ``csv`` when absent).  ``single_file`` (default true) asks for one part
    file; set it to false for large tables, which are then written by all
    their partitions in parallel.  Raises ``KeyError`` for a missing output
    folder or folder name and ``ValueError`` for an unknown format or a
    non-boolean ``single_file``.

    With ``results``, entries that name none of them are skipped with a
    warning, whatever they hold.  Of entries that share a folder, the last
    one remains.
    """
    output_dir = targets.get("output_dir")
    if not output_dir:
        raise KeyError("output_dir is not configured")
    plan = []
    for name, spec in targets.items():
        if name == "output_dir":
            continue
        if results is not None and name not in results:
            log.warning("target %r names no result and is skipped", name)
            continue
        if not isinstance(spec, Mapping):
            raise ValueError(f"target {name!r} must be a mapping, got {spec!r}")
        fmt = spec.get("format", "csv")
        if fmt not in FORMATS:
            raise ValueError(f"unsupported format {fmt!r} for {name!r}; use one of {FORMATS}")
        file_name = spec.get("file_name")
        if not file_name:
            raise KeyError(f"file_name is not configured for {name!r}")
        single = spec.get("single_file", True)
        if not isinstance(single, bool):
            raise ValueError(f"single_file of {name!r} must be true or false, got {single!r}")
        plan.append(PublishTarget(name, f"{str(output_dir).rstrip('/')}/{file_name}", fmt, single))
    last = {target.path: target for target in plan}
    return [target for target in plan if last[target.path] is target]


def _replace_folder(spark: SparkSession, staged: str, target: str, owned: set[str]) -> None:
    """Put the completely written folder ``staged`` in the place of ``target``.

    If ``target`` holds a folder this process published earlier in the
    same run (it is in ``owned``), that folder is removed once the new one is in place; any other
    existing folder is moved aside to ``<target>.replaced-<token>`` and
    kept.  The staged folder is then renamed into place: on HDFS-like file
    systems a rename is one metadata operation, so readers see the old
    complete folder, briefly none, or the new complete folder.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staged)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = dst.getFileSystem(conf)
    aside = jvm.org.apache.hadoop.fs.Path(f"{target}.replaced-{uuid.uuid4().hex[:12]}") if fs.exists(dst) else None
    if aside is not None and not fs.rename(dst, aside):
        raise OSError(f"could not move {target} aside")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staged} to {target}")
    if aside is not None and target in owned:
        fs.delete(aside, True)
    owned.add(target)


def publish(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    targets: Mapping[str, object],
    atomic: bool = False,
    owned: set[str] | None = None,
    parallel_writes: int = 4,
) -> DataFrame:
    """Write each configured result to its folder and format, one part file each
    unless a target sets ``single_file`` to false.

    The whole configuration is validated first, so a bad entry fails the
    job before the first write.  Entries naming no result are skipped with
    a warning; results without an entry are not written (nor computed,
    since plans are lazy).  Returns one row per written result:
    ``output_name``, ``format`` and ``row_count``.

    With ``atomic``, each result is first written completely to a new
    staging folder beside its target and then moved into place, so a
    reader of the target never sees a half-written folder.  ``owned``
    collects the folders published so, across calls of one run; only
    those are ever removed when replaced again.

    Up to ``parallel_writes`` results are written at once, as concurrent
    Spark jobs of the same session: report results are small, and
    concurrent jobs keep the executors busy while each one finishes its
    single-partition write.
    """
    owned = set() if owned is None else owned
    plan = validate_targets(targets, results)
    todo = []
    for target in plan:
        df = results.get(target.output_name)
        if df is None:
            log.warning("no result named %s; target skipped", target.output_name)
            continue
        todo.append((target, df))

    def write_one(item) -> tuple[str, str, int]:
        target, df = item
        if atomic:
            staged = f"{target.path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
            rows = write_table(df, staged, target.format, single_file=target.single_file)
            _replace_folder(spark, staged, target.path, owned)
        else:
            rows = write_table(df, target.path, target.format, single_file=target.single_file)
        return target.output_name, target.format, rows

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        written = list(pool.map(write_one, todo))
    schema = "output_name string, format string, row_count bigint"
    return spark.createDataFrame(written, schema)


def published_counts(spark: SparkSession, targets: Mapping[str, object], results: Collection[str] | None = None) -> DataFrame:
    """Rows currently held by each configured target folder.

    One row per configured target: ``output_name``, ``format`` and
    ``row_count``, counted by reading the folders (all counts in one job).
    ``results`` is used as in :func:`validate_targets`.
    """
    result = None
    for target in validate_targets(targets, results):
        if target.format == "csv":
            count = count_csv_rows(spark, target.path)
        else:
            count = spark.read.format(target.format).load(target.path).agg(F.count(F.lit(1)).alias("row_count"))
        one = count.select(
            F.lit(target.output_name).alias("output_name"),
            F.lit(target.format).alias("format"),
            "row_count",
        )
        result = one if result is None else result.unionByName(one)
    if result is None:
        return spark.createDataFrame([], "output_name string, format string, row_count bigint")
    return result
