"""Rule-based quality filter: plain text statistics and character perplexity.

The perplexity comes from a modified Kneser-Ney model of byte 5-grams for each
language.  Spark counts the n-grams of all distinct texts and works out their
probabilities with joins and aggregations, so the model grows with the corpus
and is never in one place.  Each occurrence is judged by the counts of all
others: a string that is found in no other text is as unlikely as it would be
in a new one.

For scoring, the model is sent to the executors as sorted arrays of n-gram
hashes with their probabilities, in blocks of at most ``block`` entries.  Each
block costs one more pass over the documents and no shuffle.

A document is rejected if its log perplexity lies outside its language's
band: ``width`` robust standard deviations around the median over all
distinct texts of that language that pass the plain rules.  The mean over a
long text varies less than over a short one, so the deviation is measured, and
the band drawn, in proportion to one over the root of the number of words.

Exact copies count once in the model and in the band.  Otherwise a text with
many copies would pass for the usual one, and the rest of its language fail.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from crashlens.llm.words import NOT_SPACE, Words, marked, ngrams, ship_package, slices, utf8, with_text_column
from crashlens.session import work_path

ORDER = 5
#: N-grams that an executor looks up at once, at most.
BLOCK = 8_000_000
#: Narrowest in half steps that kept 95% of the good texts in labelled samples without large groups of near copies.
WIDTH = 3.0
#: Least half-width of a band in log perplexity: long texts of one genre can be very alike.
LEAST_WIDTH = 0.05
#: Tasks that the documents of one language are dealt to when they meet its band.
SALTS = 256

_TEXT_BITS = 8 * ORDER
_CHUNK = 1 << 20
#: Bytes as the model sees them: white space and control characters alike, A-Z as a-z, digits as 0.
_FOLDED = np.array([32 if c <= 32 else c + 32 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c for c in range(256)], np.int64)


def _codes(texts: pa.Array, groups: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """The n-gram that ends at each byte, in chunks with their first byte's number.

    An n-gram's hash has its bytes in the lower bits and 23 bits of its
    group's checksum above.  Every text starts after white space.
    """
    data, bounds = utf8(texts)
    of_group = np.array([(zlib.crc32((g or "").encode()) & 0x7FFFFF) << _TEXT_BITS for g in groups], np.int64)
    for low in range(0, len(data), _CHUNK):
        high, before = min(low + _CHUNK, len(data)), min(low, ORDER - 1)
        seen = np.concatenate([np.full(ORDER - 1 - before, 32), _FOLDED[data[low - before : high]]])
        out = seen[: high - low].copy()
        for k in range(1, ORDER):
            out <<= 8
            out |= seen[k : k + high - low]
        for k in range(ORDER - 1):  # the first bytes of a text do not see the text before
            at = bounds[:-1][bounds[:-1] + k < bounds[1:]] + k - low
            at = at[(at >= 0) & (at < high - low)]
            own = (1 << 8 * (k + 1)) - 1
            out[at] = out[at] & own | int.from_bytes(b" " * ORDER, "big") & ~own
        yield low, out | np.repeat(of_group, np.diff(np.clip(bounds, low, high)))


def count_ngrams(docs: DataFrame, text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """Rows (code, n): how often each n-gram of a group occurs, over its distinct texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(held: list[np.ndarray]) -> pa.RecordBatch:
            codes = np.sort(np.concatenate(held))
            firsts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            return pa.RecordBatch.from_arrays([pa.array(codes[firsts]), pa.array(np.diff(firsts, append=len(codes)))], ["code", "n"])

        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, "text"):
                for _, codes in _codes(part.column("text"), part.column("grp").to_pylist()):
                    held.append(codes)
                    if sum(map(len, held)) > 8 * _CHUNK:
                        yield rows(held)
                        held = []
        if held:
            yield rows(held)

    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("grp"), F.col(text_col).cast("string").alias("text"))
    return texts.distinct().mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _discounts(levels: list[DataFrame]) -> list[list[float]]:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more, for each level."""
    tallies = [x.agg(F.lit(k).alias("k"), *(F.count_if(F.col("n") == c).alias(f"n{c}") for c in (1, 2, 3, 4))) for k, x in enumerate(levels)]
    out = []
    for _, ones, twos, threes, fours in sorted(reduce(DataFrame.union, tallies).collect()):  # a row for each level
        y = ones / max(1, ones + 2 * twos)
        cut = 1 - 2 * y * twos / max(1, ones), 2 - 3 * y * threes / max(1, twos), 3 - 4 * y * fours / max(1, threes)
        out.append([0.0, *(float(min(max(d, 0.1), k)) for k, d in enumerate(cut, 1))])
    return out


def probabilities(counts: DataFrame) -> DataFrame:
    """Rows (code, p, p_other): the probability of each n-gram's last byte after the others.

    ``p`` comes from all counts, ``p_other`` from all but one occurrence of
    the n-gram itself.  Lower orders count in how many contexts an n-gram was
    seen, not how often.  ``counts`` is read several times.
    """
    levels = [counts]
    for k in range(ORDER - 1, 0, -1):
        last = F.col("code").bitwiseAND(F.lit(-(1 << _TEXT_BITS) | (1 << 8 * k) - 1))
        levels.append(levels[-1].groupBy(last.alias("code")).agg(F.count("*").alias("n")))
    levels.reverse()
    lower = None
    for k, (level, cut) in enumerate(zip(levels, _discounts(levels))):
        after = Window.partitionBy(F.col("code").bitwiseAND(F.lit(-256)))  # at most 256 rows
        n, kinds = F.col("n"), ("ones", "twos", "more")
        level = level.withColumns({"total": F.sum("n").over(after)} | {x: F.count_if(n == c if c < 3 else n >= c).over(after) for c, x in enumerate(kinds, 1)})
        if lower is None:
            level = level.withColumns({"low": F.lit(1 / 256), "low_other": F.lit(1 / 256)})
        else:
            last = F.col("code").bitwiseAND(F.lit(-(1 << _TEXT_BITS) | (1 << 8 * k) - 1))
            level = level.withColumn("last", last).join(lower.select(F.col("code").alias("last"), F.col("p").alias("low"), F.col("p_other").alias("low_other")), "last")

        def chance(n: Column, total: Column, seen: list[Column], low: Column) -> Column:
            taken = F.when(n == 0, 0.0).when(n == 1, cut[1]).when(n == 2, cut[2]).otherwise(cut[3])
            rest = sum((x * d for x, d in zip(seen, cut[1:])), F.lit(0.0))
            return F.when(total > 0, (n - taken + rest * low) / total).otherwise(low)

        is_ = lambda c: (n == c).cast("int")
        seen = [F.col(x) for x in kinds]
        others = [seen[0] - is_(1) + is_(2), seen[1] - is_(2) + is_(3), seen[2] - is_(3)]
        low_other = F.when(n == 1, F.col("low_other")).otherwise(F.col("low"))
        lower = level.select("code", chance(n, F.col("total"), seen, F.col("low")).alias("p"), chance(n - 1, F.col("total") - 1, others, low_other).alias("p_other"))
    return lower


_STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_bytes long, log_p double"
)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated_words(hashes: np.ndarray, n: int) -> int:
    """Words inside any n-word window that occurs more than once."""
    grams = ngrams(hashes, n)
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    if not same.any():
        return 0
    twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    return int(marked(order[twice], n, len(hashes)).sum())


def text_statistics(
    docs: DataFrame, text_col: str = "text", group_col: str = "lang", out_col: str = "stats", keep: list[str] | None = None,
    repeat_window: int = 8, block: int = BLOCK,
) -> DataFrame:
    """Add a struct of word, symbol and repetition counts and the log perplexity of each whole text.

    Words are runs of anything but ASCII white space.  Null and empty texts
    count as no words and have no perplexity.
    """
    spark, paths = docs.sparkSession, [work_path(docs.sparkSession, "ngrams") for _ in range(2)]
    count_ngrams(docs, text_col, group_col).write.parquet(paths[0])
    probabilities(spark.read.parquet(paths[0])).select("code", F.log("p_other").cast("float").alias("log_p")).write.parquet(paths[1])
    model = spark.read.parquet(paths[1])
    blocks = max(1, -(-model.count() // block))
    keep = [c for c in (docs.columns if keep is None else keep) if c != out_col]

    def scorer(sent, earlier: bool):
        def start():
            known, log_p = sent.value

            def compute(texts: pa.Array, part: pa.RecordBatch) -> dict:
                groups, (_, bounds) = part.column(group_col).to_pylist(), utf8(texts)
                out = dict(zip(names, part.column(out_col).flatten())) if earlier else _plain_statistics(texts, repeat_window)
                total = np.array(out["log_p"], float) if earlier else np.zeros(len(texts))
                for low, codes in _codes(texts, groups) if len(known) else ():
                    slots = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    sums = np.concatenate([[0.0], np.cumsum(np.where(known[slots] == codes, log_p[slots], 0), dtype=float)])
                    total += np.diff(sums[np.clip(bounds - low, 0, len(codes))])
                return out | {"log_p": total}

            return compute

        return start

    names, out = [f.split()[0] for f in _STATISTICS.split(", ")], docs
    for k in range(blocks):
        if k:  # so that executors hold one block at a time
            path = work_path(spark, "scores")
            out.write.parquet(path)
            out = spark.read.parquet(path)
        own = model.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == k).toArrow()  # about ``block`` rows
        codes, log_p = (own.column(c).to_numpy() for c in ("code", "log_p"))
        order = np.argsort(codes)
        sent = spark.sparkContext.broadcast((codes[order], log_p[order]))
        out = with_text_column(out, text_col, out_col, _STATISTICS, scorer(sent, k > 0), list(dict.fromkeys([*keep, text_col, group_col])), [group_col, *([out_col] if k else [])])
    found = F.col(f"`{out_col}`")
    perplexity = F.when(found.n_bytes > 0, -found.log_p / found.n_bytes)
    return out.select(*(F.col(f"`{c}`") for c in keep), found.withField("log_perplexity", perplexity).dropFields("log_p").alias(out_col))


def _plain_statistics(texts: pa.Array, repeat_window: int) -> dict[str, list]:
    """All statistics but the sum of log probabilities."""
    words = Words(texts, NOT_SPACE)
    hashes, out = words.hashes(), {f.split()[0]: [] for f in _STATISTICS.split(", ")}
    for row in range(len(texts)):
        text = words.data[words.bounds[row] : words.bounds[row + 1]]
        own = slice(words.first[row], words.first[row + 1])
        lines = [x for x in text.tobytes().split(b"\n") if x.strip()]
        out["n_words"].append(own.stop - own.start)
        out["word_chars"].append(np.count_nonzero(NOT_SPACE[text] & ((text & 0xC0) != 0x80)))
        out["n_symbols"].append(np.count_nonzero(_SYMBOLS[text]))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(_repeated_words(hashes[own], repeat_window))
        out["n_bytes"].append(len(text))
    return out


def _with_language(rows: DataFrame, languages: DataFrame) -> DataFrame:
    """Left join on ``grp`` where one language may hold most of the rows."""
    every = languages.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int")).join(every, ["grp", "salt"], "left")


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_col: str = "lang",
    least_words: int = 20, most_repeated_percent: int = 30, width: float = WIDTH, least_width: float = LEAST_WIDTH,
) -> DataFrame:
    """One row per document: its statistics, its language's band and whether it stays.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with
    too large a share of words in repeated 8-word windows; null and empty
    texts are among them.  Others stay if their log perplexity lies in
    [``lower``, ``upper``].  Documents without a language share one model
    and band.  Repeated rows get the same verdict.
    """
    spark = docs.sparkSession
    group, text = F.coalesce(F.col(group_col).cast("string"), F.lit("")), F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).alias("id"), group.alias("grp"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    path = work_path(spark, "quality")
    text_statistics(docs, "text", "grp", "stats", ["id", "grp", "text_hash"]).select("id", "grp", "text_hash", "stats.*").write.parquet(path)
    scored = spark.read.parquet(path).withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")))
    sound = scored.where(~F.col("base_failed")).groupBy("grp", "text_hash").agg(*(F.min(c).alias(c) for c in ("n_words", "log_perplexity")))
    root = F.sqrt(F.greatest("n_words", F.lit(1)))
    middle = sound.groupBy("grp").agg(F.percentile_approx("log_perplexity", 0.5, 1000).alias("middle"))
    away = F.abs(F.col("log_perplexity") - F.col("middle")) * root
    spread = _with_language(sound, middle).groupBy("grp", "middle").agg((1.4826 * F.percentile_approx(away, 0.5, 1000)).alias("spread"))
    half = F.greatest(F.lit(least_width), width * F.col("spread") / root)
    inside = F.col("log_perplexity").between(F.col("lower"), F.col("upper"))
    banded = _with_language(scored, spread).withColumns({"lower": F.col("middle") - half, "upper": F.col("middle") + half})
    return banded.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"), "log_perplexity", "lower", "upper",
    )
