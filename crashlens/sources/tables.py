"""Loading the crash tables by name, in any supported format.

Every loaded table is conformed to its declared schema: columns are
selected by name and cast to their declared types, and columns the
analyses do not know are dropped.  With Parquet or ORC input the
selection prunes the scan to the columns a plan needs, and filters on
them are pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from crashlens.schemas import ALIASES, LOOSE_TABLES, REQUIRED_COLUMNS, TABLES, conform, schema_of
from crashlens.sources.csv import CSV_DIALECT, read_csv_header, read_csv_typed, read_csv_untyped

FORMATS = ("csv", "parquet", "orc", "json")


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        if fmt not in FORMATS:
            raise ValueError(f"unsupported source format {fmt!r}; use one of {FORMATS}")
        return fmt
    lowered = path.rstrip("/").lower()
    for ext in FORMATS:
        if lowered.endswith("." + ext):
            return ext
    return "csv"


def source_format(spec: str | Mapping[str, str]) -> str:
    """The format of a configured source: named, by its extension, or else CSV."""
    return _format_of(spec, None) if isinstance(spec, str) else _format_of(spec["path"], spec.get("format"))


def load_source(spark: SparkSession, name: str, spec: str | Mapping[str, str]) -> DataFrame:
    """Load one configured source; see :func:`load_source_with_width`."""
    return load_source_with_width(spark, name, spec)[0]


def load_source_with_width(
    spark: SparkSession, name: str, spec: str | Mapping[str, str]
) -> tuple[DataFrame, int]:
    """Load one configured source, with the number of columns the source carries.

    ``spec`` is a path, or a mapping with ``path`` and optionally
    ``format`` and, for CSV, ``multi_line``.  Without a format, the path's extension decides and plain
    paths are read as headed CSV.  A known table name is conformed to its
    declared schema; any other name, and an endorsement or restriction
    table whose columns differ from the declared ones, is loaded with the
    columns it carries (CSV as strings, since nothing is inferred).  The width is the
    number of columns in the source itself (the header, for CSV), before
    any conforming.

    Quoted CSV values may hold line breaks, so each file is read whole in
    one task.  Set ``multi_line`` to false where no value holds any, and
    large files are split over many tasks.
    """
    path, fmt = spec if isinstance(spec, str) else spec["path"], source_format(spec)
    declared = schema_of(name)
    multi_line = isinstance(spec, str) or bool(spec.get("multi_line", True))
    if fmt == "csv":
        if declared is not None:
            header = read_csv_header(spark, path)
            if name in LOOSE_TABLES and not _carries(header, declared):
                return read_csv_untyped(spark, path, header=True, multi_line=multi_line), len(header)
            return read_csv_typed(spark, path, declared, multi_line, REQUIRED_COLUMNS.get(name)), len(header)
        df = read_csv_untyped(spark, path, header=True, multi_line=multi_line)
        return df, len(df.columns)
    if fmt == "json":
        reader = spark.read.option("timestampFormat", CSV_DIALECT["timestampFormat"])
        if declared is not None and name not in LOOSE_TABLES:
            reader = reader.schema(declared)
        df = reader.json(path)
    else:
        df = spark.read.format(fmt).load(path)
    width = len(df.columns)
    if declared is None or (name in LOOSE_TABLES and not _carries(df.columns, declared)):
        return df, width
    return conform(df, declared, REQUIRED_COLUMNS.get(name)), width


def _carries(columns, declared) -> bool:
    present = {c.upper() for c in columns}
    return all(f.name.upper() in present for f in declared.fields)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<folder>/<name>.<fmt>`` and conform it to its declared schema."""
    stored = ALIASES.get(name, name)
    return load_source(spark, stored, {"path": f"{folder.rstrip('/')}/{stored}.{fmt}", "format": fmt})


def read_crash_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = tuple(TABLES),
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read several crash tables stored as ``<folder>/<name>.<fmt>``."""
    return {name: read_table(spark, folder, name, fmt) for name in names}
