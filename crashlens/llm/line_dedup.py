"""Remove passages of whole lines that occurred earlier in the corpus.

A passage is a run of lines with ``least_words`` words or more.  The method
is winnowing over line hashes.  From every line on, the lines that together
reach ``least_words`` words form a window, and the line with the smallest
hash in it is its fingerprint.  A repeated passage holds the same windows as
its first copy, so it shares their fingerprints with it, at the same places.

Only lines that are some window's fingerprint are kept, each with the windows
it stands for.  Those whose line is the fingerprint of no other place are
dropped, which in ordinary text is most of them.  The windows of the rest are
joined to the earliest place in the corpus with an equal window.  From the
fingerprint the match is extended line by line in both directions, and the
matching lines go from the later place.  A window matches one place only,
however often the passage occurs, so the work grows with the text and not
with the square of the copies.

Lines travel as hashes; only the last step moves texts.  All of it is built
from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.joins import join_counted
from crashlens.session import work_path

LEAST_WORDS = 50

#: Between a line and the next one with a word in it: blank lines belong to the line before.
_NEXT_LINE = r"(?<=\n)(?=[^\S\n]*\S)"


def _same_from_start(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    first_other = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(first_other == 0, F.size(a)).otherwise(first_other - 1).cast("int")


def line_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Rows (key, id, own, windows): the lines that are fingerprints.

    ``key`` is the hash of id and text.  ``own`` has the line's hash and
    number, and the lines before and after it as far as windows reach.
    ``windows`` are the hashes of the windows it is the fingerprint of.
    """
    lines = F.transform(
        F.split(F.coalesce(F.col("text"), F.lit("")), _NEXT_LINE, -1),
        lambda x: F.struct(F.xxhash64(F.btrim(x, F.lit(" \t\r\n"))).alias("h"), F.regexp_count(x, F.lit(r"\S+")).alias("words")),
    )
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    hashed = texts.select("id", F.xxhash64("id", "text").alias("key"), lines.alias("lines")).dropDuplicates(["key"])
    path = work_path(docs.sparkSession, "lines")
    hashed.write.parquet(path)  # read twice below: a few numbers for each line instead of the texts
    hashed = docs.sparkSession.read.parquet(path)
    by_doc = Window.partitionBy("key").orderBy("line")
    rows = (
        hashed.select("key", "id", F.posexplode("lines").alias("line", "x"))
        .where("x.words > 0")
        .select("key", "id", "line", "x.h", "x.words")
        .withColumn("end", F.sum("words").over(by_doc.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.col("words"))
    )
    by_start = Window.partitionBy("key").orderBy("start")
    ahead = by_start.rangeBetween(0, least_words - 1)
    behind = Window.partitionBy("key").orderBy("end").rangeBetween(1 - least_words, 0)
    none = F.array().cast("array<bigint>")
    rows = rows.withColumn("behind", F.reverse(F.collect_list("h").over(behind))).withColumn("ahead", F.collect_list("h").over(ahead))
    place = F.struct("h", "line", F.coalesce(F.lag("behind").over(by_start), none).alias("before"), F.coalesce(F.lead("ahead").over(by_start), none).alias("after"))
    rows = rows.withColumns({"reach": F.max("end").over(ahead), "place": place})
    windows = rows.withColumn("own", F.min_by("place", F.struct("h", "line")).over(ahead)).where(F.col("reach") - F.col("start") >= least_words)
    return windows.groupBy("key", "id", "own").agg(F.collect_list(F.xxhash64("ahead")).alias("windows"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Rows (key, runs): the runs of lines that repeat an earlier passage, for each document with any.

    ``key`` is the hash of id and text; ``runs`` holds (first, last) line numbers.
    """
    spark = docs.sparkSession
    path = work_path(spark, "fingerprints")
    line_fingerprints(docs, id_col, text_col, least_words).withColumn("h", F.col("own.h")).write.parquet(path)
    marks = spark.read.parquet(path)
    again = marks.groupBy("h").agg(F.count("*").alias("among")).where("among > 1")
    path = work_path(spark, "windows")
    join_counted(marks, again, "h", "among").select("key", "id", "own", F.explode("windows").alias("window")).write.parquet(path)
    windows = spark.read.parquet(path)
    firsts = windows.groupBy("window").agg(F.min(F.struct("id", "key", "own")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = join_counted(windows, firsts, "window", "n").where("key != first.key or own.line != first.own.line")
    first, last = F.col("own.line") - _same_from_start(F.col("own.before"), F.col("first.own.before")), F.col("own.line") + _same_from_start(F.col("own.after"), F.col("first.own.after"))
    return later.select("key", F.struct(first.alias("first"), last.alias("last")).alias("run")).groupBy("key").agg(F.collect_set("run").alias("runs"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out_col: str = "removed_lines", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the passages that occur earlier, and the number of lines that went.

    Earlier means a smaller id, or further up in the same text.  Documents
    without such a passage keep their text as it is.  A text that repeats
    earlier passages throughout becomes empty; its row stays.  Null stays
    null.  Rows equal in id and text count as one document and are treated
    alike.  An earlier column called ``out_col`` is replaced.
    """
    runs = repeated_lines(docs, id_col, text_col, least_words)
    row, keep = F.struct(*(F.col(f"`{c}`") for c in docs.columns)), [c for c in docs.columns if c != out_col]
    text = F.col("row").getField(text_col).cast("string")
    joined = docs.select(row.alias("row")).join(runs, F.xxhash64(F.col("row").getField(id_col), text) == F.col("key"), "left")
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"]))))
    joined = joined.select("row", gone.alias("gone"))
    left = F.array_join(F.filter(F.split(text, _NEXT_LINE, -1), lambda x, i: ~F.array_contains("gone", i)), "")
    columns = {c: F.col("row").getField(c) for c in keep}
    columns[text_col] = F.when(F.col("gone").isNull(), columns[text_col]).otherwise(left)
    return joined.select(*(x.alias(c) for c, x in columns.items()), F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias(out_col))
