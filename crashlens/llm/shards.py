"""Contiguous shards of nearly equal size in bytes.

Documents are put in order of their id by a range partitioning, and each
partition's total bytes and rows are summed.  The totals of the partitions
before give every partition its offset, so a running sum inside it yields
the global prefix sum without gathering the rows anywhere.  The prefix sums
are cut at equal targets.  Only ids, sizes and checksums are moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import work_path


def byte_balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot.

    ``size`` is the UTF-8 length of the text plus one; null counts as empty.
    A document goes to the shard in which its middle byte falls, so shards
    differ by less than two documents' sizes.  ``slot`` counts from 0 in each
    shard, in order of id, then of checksum and size; rows equal in these
    are interchangeable.  A shard stays empty if one document spans it.
    """
    spark, paths = docs.sparkSession, [work_path(docs.sparkSession, "shards") for _ in range(2)]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    sized = docs.select(F.col(f"`{id_col}`").alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sized.write.parquet(paths[0])  # range partitioning reads its input twice: let that be these few bytes a row
    order = ["id", "text_crc32", "size"]
    ranged = spark.read.parquet(paths[0]).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).write.parquet(paths[1])

    rows = spark.read.parquet(paths[1])
    earlier, all_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    offsets = totals.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(all_parts).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(F.broadcast(offsets), "part").select(  # one row for each partition
        *order, (F.col("bytes_before") + F.sum("size").over(inside)).alias("end"), (F.col("rows_before") + F.count("*").over(inside)).alias("number"), "total"
    )
    placed = placed.withColumn("shard", F.expr(f"cast(least((2 * end - size) * {shards} div (2 * total), {shards - 1}) as int)"))
    starts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))
