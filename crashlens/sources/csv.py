"""CSV extracts: typed reads bound by header name, untyped reads, quarantine.

One dialect is used for reading and writing so that every value survives a
round trip: fields are quoted with ``"`` and a quote inside a field is
doubled (RFC 4180); surrounding white space is kept; timestamps carry
microseconds and a zone offset.  A NULL is written as an empty unquoted
field and an empty string as ``""``.  Spark would read both back as NULL,
so readers map a quoted empty field to a marker first and turn the marker
back into an empty string.  In a file of one column a NULL would be a line
with nothing on it, which readers skip, so there it is written as ``\\N``.

A value may hold line breaks.  Reading it back needs ``multi_line``, which
reads every file whole in one task; files written by many tasks are still
read in parallel.  :func:`count_csv_rows` counts them without that.

No reader infers types unless asked to: inference is a full extra pass
over the input and loses leading zeros of digit strings.  Columns are bound by the header's
names and parsed straight into their declared types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schemas import conform, missing_columns

CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# What a quoted empty field reads as before it is turned back into "".
_EMPTY_MARK = "\u0000"
_CORRUPT = "_corrupt_record"

#: NULL in a file of one column.
LONE_NULL = "\\N"


def escape_lone_column(df: DataFrame) -> DataFrame:
    """``df`` for a file of one column: a text that reads like its NULL gets one more backslash."""
    field = df.schema.fields[0]
    if len(df.columns) > 1 or not isinstance(field.dataType, T.StringType):
        return df
    text = F.col(f"`{field.name}`")
    return df.select(F.when(text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text).alias(field.name))


def _reader(spark: SparkSession, multi_line: bool, columns: int):
    return (
        spark.read.options(**CSV_DIALECT)
        .option("emptyValue", _EMPTY_MARK)
        .option("nullValue", LONE_NULL if columns == 1 else CSV_DIALECT["nullValue"])
        .option("multiLine", str(multi_line).lower())
    )


def _restore_texts(df: DataFrame) -> DataFrame:
    """Turn the marker of empty fields into empty strings, and undo :func:`escape_lone_column`."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType) and field.name != _CORRUPT:
            text = F.when(c.rlike(r"\A\\\\+N\z"), F.substring(c, 2, 1 << 30)).otherwise(c) if len(df.columns) == 1 else c
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(text)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a headed CSV folder or file.

    Spark reads only the first line of the first file for this; it is not
    a pass over the data.
    """
    return spark.read.options(**CSV_DIALECT).option("header", "true").csv(path).columns


def _schema_in_header_order(header: list[str], declared: T.StructType) -> T.StructType:
    by_name = {f.name.upper(): f for f in declared.fields}
    fields = []
    for name in header:
        f = by_name.get(name.upper())
        fields.append(T.StructField(name, f.dataType if f else T.StringType(), True))
    return T.StructType(fields)



def read_csv_typed(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    multi_line: bool = False,
    required=None,
) -> DataFrame:
    """Read headed CSV, binding columns by header name, into declared types.

    The header may list the columns in any order and may carry columns the
    declaration does not know; those are dropped.  The parse schema is
    built in header order, and Spark checks every file's header against it
    (``enforceSchema=false``), so a file whose columns differ fails instead
    of being bound by position.  Set ``multi_line`` when quoted values may
    contain line breaks (files are then read whole, one task each).
    ``required`` names the declared columns the header must carry (all of
    them when None); other declared columns it lacks load as NULL.
    """
    header = read_csv_header(spark, path)
    lacking, _ = missing_columns(header, declared, declared.fieldNames() if required is None else required)
    if lacking:
        raise ValueError(f"header lacks declared columns {lacking}: {header}")
    parse = _schema_in_header_order(header, declared)
    raw = (
        _reader(spark, multi_line, len(header))
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(parse)
        .csv(path)
    )
    return conform(_restore_texts(raw), declared, required)


def read_csv_untyped(
    spark: SparkSession,
    path: str,
    header: bool = False,
    multi_line: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV without declared types: by default all columns are strings.

    Without a header the columns are named ``_c0``, ``_c1``, ... in file
    order.  NULL (an empty unquoted field) and the empty string (``""``)
    stay distinct.  ``infer_types`` asks Spark to infer column types
    instead, at the price of an extra pass over the input and of lossy
    guesses (an all-digit ZIP column becomes a number); declared types
    (:func:`read_csv_typed`) avoid both.
    """
    columns = len(spark.read.options(**CSV_DIALECT).csv(path).columns)  # from the first line
    raw = (
        _reader(spark, multi_line, columns)
        .option("header", str(header).lower())
        .option("inferSchema", str(infer_types).lower())
        .csv(path)
    )
    return _restore_texts(raw)


def count_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """The number of rows in headed CSV written in this package's dialect, as ``row_count``.

    Values may hold line breaks, and yet many tasks share a large file: a
    row ends with the line up to which the file holds an even number of
    quotes.  Quotes are summed within each block of a file first, then over
    its blocks.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    so_far = F.sum("quotes").over(Window.partitionBy("file", "block").orderBy("line"))
    blocks = lines.select("file", "block", so_far.alias("quotes")).groupBy("file", "block").agg(
        F.count_if(F.col("quotes") % 2 == 0).alias("even"),
        F.count_if(F.col("quotes") % 2 == 1).alias("odd"),
        F.max("quotes").alias("quotes"),
    )
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block")) - F.col("quotes")
    ends = blocks.select("file", F.when(before % 2 == 0, F.col("even")).otherwise(F.col("odd")).alias("rows"))
    files = ends.groupBy("file").agg((F.sum("rows") - 1).alias("rows"))  # without the header
    return files.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"))


@dataclass
class QuarantinedRead:
    """Result of a read that set malformed lines apart."""

    rows: DataFrame
    quarantine_path: str
    loaded: int
    quarantined: int


def read_csv_with_quarantine(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    staging_path: str,
    quarantine_path: str,
) -> QuarantinedRead:
    """Read headed CSV into declared types, setting malformed lines apart.

    A line is malformed when its field count differs from the header or a
    non-empty field does not parse as its declared type.  Such a line is
    not loaded and not turned into NULLs: it is written unchanged, as text,
    to ``quarantine_path``.

    The CSV is parsed once.  The parse, with the raw text of each malformed
    line, is written to ``staging_path`` (a folder the cluster shares), and
    both the loaded rows and the quarantine are read from that table.  This
    cuts the lineage, so a lost executor never forces a re-parse, and it is
    what Spark requires before the corrupt-record column may be queried on
    its own.
    """
    header = read_csv_header(spark, path)
    lacking, _ = missing_columns(header, declared, declared.fieldNames())
    if lacking:
        raise ValueError(f"header lacks declared columns {lacking}: {header}")
    parse = _schema_in_header_order(header, declared)
    parse = T.StructType([*parse.fields, T.StructField(_CORRUPT, T.StringType(), True)])
    raw = (
        _reader(spark, False, len(header))
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .schema(parse)
        .csv(path)
    )
    raw.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    bad = staged.where(F.col(_CORRUPT).isNotNull()).select(F.col(_CORRUPT).alias("value"))
    bad.write.mode("overwrite").text(quarantine_path)
    good = _restore_texts(staged.where(F.col(_CORRUPT).isNull()).drop(_CORRUPT))
    rows = conform(good, declared)
    counts = staged.agg(
        F.count_if(F.col(_CORRUPT).isNull()).alias("loaded"),
        F.count_if(F.col(_CORRUPT).isNotNull()).alias("quarantined"),
    ).first()
    return QuarantinedRead(rows, quarantine_path, int(counts["loaded"]), int(counts["quarantined"]))
