"""Loading every configured source as a named table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import load_source_with_width


def ingest_manifest(spark: SparkSession, sources: Mapping[str, object]) -> DataFrame:
    """Register each configured source as a temporary view under its name.

    Later analyses and SQL read the tables by name (``spark.table(name)``);
    registering a name again replaces the earlier table.  Tables with a
    declared schema are conformed to it; others keep the columns their
    header carries.  A ready-made DataFrame may be given instead of a path
    and is registered as it is.  A path that does not exist fails the job.

    Returns one row per name: ``table_name``, ``row_count`` (data lines,
    repeats counted) and ``column_count`` (columns the source carries).  The counts
    of all tables are computed in one job.
    """
    counts: DataFrame | None = None
    for name, spec in sources.items():
        if isinstance(spec, DataFrame):
            df, width = spec, len(spec.columns)
        else:
            df, width = load_source_with_width(spark, name, spec)
        df.createOrReplaceTempView(name)
        one = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(width).cast("int").alias("column_count"),
        )
        counts = one if counts is None else counts.unionByName(one)
    if counts is None:
        raise ValueError("no sources configured")
    return counts
