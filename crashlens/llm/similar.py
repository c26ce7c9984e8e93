"""Join texts whose word 5-grams have a Jaccard similarity of 0.8 or more.

1. Texts with equal sets of n-grams are one node, so copies cost nothing
   further on.
2. MinHash bands put similar nodes into common buckets.  Buckets with the
   same members count once.
3. Within a bucket, MinHash values are compared in steps.  A pair is dropped
   as soon as the posterior probability that its similarity reaches the
   threshold falls below a tolerance; the rest is verified exactly on the
   n-grams.  Large buckets are cut into blocks, and each task compares two
   blocks, so no task holds a whole bucket and no pair leaves a task as a row.
4. Tasks return, for each node, its number of links and one linked node;
   connected components of these give the groups of near duplicates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import NOT_SPACE, Words, mix, ngrams, with_text_column
from crashlens.operators.components import connected_components
from crashlens.session import work_path

THRESHOLD = 0.8
SHINGLE = 5
#: Bands of MinHash values and values in a band: two texts at the threshold share no band once in 20 million times.
BANDS, ROWS = 32, 4
#: A pair is dropped if it reaches the threshold with a probability below this.
TOLERANCE = 1e-7
#: MinHash values compared in each step.
STEP = 16
#: Nodes of a bucket that a task holds at once, twice.
BLOCK = 256

_HASHES = BANDS * ROWS
_RANDOM = np.random.default_rng(7).integers(0, 1 << 32, (3, _HASHES), dtype=np.uint32)
_XOR, _TIMES = _RANDOM[0][:, None], (_RANDOM[1] | 1)[:, None]


def shingle_sets(texts: pa.Array, n: int = SHINGLE) -> list[np.ndarray]:
    """The distinct word n-grams of each text as sorted hashes; a shorter text is one n-gram."""
    words = Words(texts, NOT_SPACE)
    hashes = words.hashes()
    return [np.unique(ngrams(hashes[a:b], min(n, b - a))) if b > a else np.empty(0, np.uint64) for a, b in zip(words.first[:-1], words.first[1:])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low, out = (shingles >> np.uint64(32)).astype(np.uint32), np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 2048):
        np.minimum(out, ((low[k : k + 2048] ^ _XOR) * _TIMES).min(axis=1), out=out)
    return out


def _bands(values: np.ndarray) -> np.ndarray:
    bands = values.reshape(-1, BANDS, ROWS).astype(np.uint64)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(ROWS):
        out = mix(out ^ bands[:, :, k]) + np.uint64(k)
    return out.view(np.int64)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """How many of ``compared`` MinHash values must agree for a pair to stay.

    With a uniform prior, the similarity after m matches in n values follows
    a Beta distribution, whose upper tail at t is the chance of at most m
    successes in n + 1 trials of probability t.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def similar_pairs(sets: list[np.ndarray], pairs: tuple[np.ndarray, np.ndarray], threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sets that reach the threshold: pruned on MinHash values, then verified."""
    left, right = pairs
    values = np.stack([signature(s) for s in sets])
    matches = np.zeros(len(left), np.int64)
    for k in range(0, _HASHES, STEP):
        matches += (values[left, k : k + STEP] == values[right, k : k + STEP]).sum(axis=1)
        stay = matches >= least_matches(k + STEP, threshold, tolerance)
        left, right, matches = left[stay], right[stay], matches[stay]
    if not len(left):
        return left, right
    used, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = places[: len(left)], places[len(left) :]
    sizes = np.array([len(sets[k]) for k in used])
    _, columns, counts = np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True, return_counts=True)
    rows, shared = np.repeat(np.arange(len(used)), sizes), counts[columns] > 1
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    common, order = np.zeros((len(used), len(used)), np.float32), np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for low in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        part = slice(*np.searchsorted(columns, [low, low + 4096]))
        has = np.zeros((len(used), 4096), np.float32)
        has[rows[part], columns[part] - low] = 1
        common += has @ has.T
    both = common[a, b].astype(np.int64)
    stay = both >= threshold * (sizes[a] + sizes[b] - both) - 1e-9
    return left[stay], right[stay]


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of n items is linked to, over any number of links."""
    roots = np.arange(n)
    while True:
        before = roots.copy()
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def _compare(threshold: float, tolerance: float, shingle: int):
    def compare(group: pa.Table) -> pa.Table:
        nodes, first = np.unique(group.column("node").to_numpy(), return_index=True)
        group = group.take(first)
        bucket, blocks, copies = group.column("bucket")[0].as_py(), group.column("block").to_numpy(), group.column("copies").to_numpy()
        keys = np.array(group.column("keys").to_pylist(), np.int64)  # by band; 0 where no bucket is kept
        left, right = np.triu_indices(len(nodes), 1)
        if group.column("low")[0].as_py() != group.column("high")[0].as_py():
            across = blocks[left] != blocks[right]
            left, right = left[across], right[across]
        own = int(np.flatnonzero(keys[0] == bucket)[0])
        for band in range(own):  # a pair is compared in the first bucket that it shares
            met = (keys[left, band] == keys[right, band]) & (keys[left, band] != 0)
            left, right = left[~met], right[~met]
        links, roots = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        if len(left):
            used, places = np.unique(np.concatenate([left, right]), return_inverse=True)
            sets = shingle_sets(group.column("text").take(pa.array(used)).combine_chunks(), shingle)
            a, b = similar_pairs(sets, (places[: len(left)], places[len(left) :]), threshold, tolerance)
            a, b = used[a], used[b]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            roots = _roots(len(nodes), a, b)
        linked = links > 0
        return pa.table({"node": nodes[linked], "linked": nodes[roots[linked]], "links": links[linked]})

    return compare


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    threshold: float = THRESHOLD, shingle: int = SHINGLE, tolerance: float = TOLERANCE, block: int = BLOCK,
) -> DataFrame:
    """One row per document: its id, ``class_id``, ``copy_id``, ``n_links``, ``is_first`` and ``row_hash``.

    ``n_links`` counts the other documents whose similarity reaches the
    threshold.  ``class_id`` is the smallest id among the documents that are
    linked directly or through others, ``copy_id`` the smallest among those
    with an equal set of n-grams.  ``is_first`` marks one row of each class.
    ``row_hash`` is Spark's ``xxhash64`` of id and text, to find the row again.

    Words are separated by ASCII white space and compared as they are.  A
    text of fewer words than an n-gram is one n-gram.  Null, empty and blank
    texts have no words and are copies of each other.  Repeated rows are
    copies too, of which one is the first.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def start():
        def sketch(texts: pa.Array, _: pa.RecordBatch) -> dict:
            sets = shingle_sets(texts, shingle)
            bands = _bands(np.stack([signature(s) for s in sets]))
            nodes = [int((np.bitwise_xor.reduce(mix(s)) ^ mix(np.array([len(s)], np.uint64))[0]).view(np.int64)) if len(s) else 0 for s in sets]
            return {"node": nodes, "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())}

        return sketch

    sketches = with_text_column(rows.withColumn("row", F.xxhash64("id", "text")), "text", "sketch", "node long, bands array<long>", start, ["id", "row"])
    path = work_path(spark, "sketches")
    sketches.select("id", "row", F.monotonically_increasing_id().alias("place"), "sketch.*").write.parquet(path)
    sketches = spark.read.parquet(path)
    classes = sketches.groupBy("node").agg(F.count("*").alias("copies"), F.min(F.struct("id", "place", "row")).alias("first"), F.any_value("bands").alias("bands"))
    path = work_path(spark, "classes")
    classes.write.parquet(path)
    classes = spark.read.parquet(path)

    entries = classes.where("node != 0").select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")).where("size > 1")
    buckets = buckets.groupBy("members", "size").agg(F.min("bucket").alias("bucket"))
    kept = entries.join(buckets.select("bucket", "size"), "bucket").groupBy("node").agg(F.collect_list(F.struct("band", "bucket", "size")).alias("kept"))
    by_band = F.expr(f"transform(sequence(0, {BANDS - 1}), b -> coalesce(get(filter(kept, x -> x.band = b), 0).bucket, 0L))")
    texts = classes.join(kept, "node").select("node", "copies", "first.row", "kept", by_band.alias("keys")).join(rows.select(F.xxhash64("id", "text").alias("row"), "text"), "row")
    placed = texts.select("node", "copies", "keys", "text", F.explode("kept").alias("x")).select("node", "copies", "keys", "text", "x.bucket", F.ceil(F.col("x.size") / block).cast("int").alias("blocks"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("node", "copies", "keys", "text", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = placed.groupBy("bucket", "low", "high").applyInArrow(_compare(threshold, tolerance, shingle), "node long, linked long, links long")
    path = work_path(spark, "links")
    found.write.parquet(path)
    found = spark.read.parquet(path)

    components = connected_components(found.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = classes.select("node", "copies", "first").join(links, "node", "left").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = nodes.groupBy("component").agg(F.min("first").alias("class"))
    nodes = nodes.join(firsts, "component").select("node", "first", "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("id", "place", "node", "row").join(nodes, "node").select(
        F.col("id").alias(id_col), F.col("class.id").alias("class_id"), F.col("first.id").alias("copy_id"), "n_links", (F.col("place") == F.col("class.place")).alias("is_first"), F.col("row").alias("row_hash"),
    )


def keep_first_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row, of the smallest id, for each class of near duplicates.

    Takes the options of :func:`near_duplicates`, which also says how nulls,
    empty texts and repeated rows are treated.
    """
    firsts = near_duplicates(docs, id_col, text_col, **options).where("is_first").select("row_hash")
    hashed = docs.select(F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).alias("row_hash"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    kept = hashed.join(firsts, "row_hash").dropDuplicates(["row_hash"])
    return kept.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
