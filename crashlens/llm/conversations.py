"""The prefix trie of conversations: what serving or training on them could share.

A node stands for a distinct sequence of first turns.  The trie is built from
its deepest nodes upwards by truncation peeling: the conversations that end
at a depth are merged with the nodes that survive from below, the last turn
is stripped, and what has become equal is grouped again, with its totals
added up.  Nodes are found and summed in the same pass.

A round strips up to ``stride`` turns at once, so that its number does not
grow with every turn: each sequence contributes to its truncations of these
depths, and each node found so to the nodes above it.  Both are plain sums,
combined in every task before the shuffle, so a node that most conversations
share is no hot spot.  Conversations of up to ``stride`` turns need one round.

Turns travel as hashes with their sizes; texts are read once and never moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.joins import join_counted
from crashlens.session import work_path

#: Turns that a round strips, at most.
STRIDE = 16
#: Ids that differ only in so many lower bits are joined into one piece before they are hashed.
_PIECE_BITS = 10


def _key(path: Column) -> Column:
    """128 bits that stand for an array of hashes."""
    return F.array(F.xxhash64(path), F.xxhash64(F.lit(1), path))


def _key_at(depth: int, stride: int) -> Column:
    """The key of the node that a ``path`` passes at ``depth``, a multiple of ``stride``; empty for the root."""
    none = F.array().cast("array<bigint>")
    if not depth:
        return none
    return F.aggregate(F.sequence(F.lit(0), F.lit(depth // stride - 1)), none, lambda key, k: _key(F.concat(key, F.slice("path", k * stride + 1, F.lit(stride)))))


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows (conv, path, sizes): hash and size in bytes of each conversation's turns, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", F.xxhash64(role, text).alias("hash"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv"), turn.alias("x"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None)))
    listed = rows.groupBy("conv").agg(F.sort_array(F.collect_list("x")).alias("x"))
    return listed.select("conv", F.col("x.hash").alias("path"), F.col("x.size").alias("sizes"))


def _hash_ids(members: DataFrame) -> DataFrame:
    """Rows (first, ids_sha256): the hash of the ascending ids of rows (path, conv) with an equal path.

    A path may be that of any share of all conversations, so its ids are
    joined to pieces first and then hashed as they stream by in order.
    """
    piece = F.sort_array(F.collect_list("conv")).alias("ids")
    pieces = members.select(_key(F.col("path")).alias("key"), "conv").groupBy("key", F.shiftright("conv", _PIECE_BITS)).agg(piece)
    rows = pieces.select("key", F.col("ids")[0].alias("first"), F.array_join("ids", ",").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = state = None
        done: list[tuple] = []
        for batch in batches:
            for own, start, text in zip(*(batch.column(c).to_pylist() for c in ("key", "first", "text"))):
                if own == key:
                    state.update(b"," + text.encode())
                    continue
                if state:
                    done.append((first, state.hexdigest()))
                key, first, state = own, start, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["first", "ids_sha256"])
                done = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([state.hexdigest()])], ["first", "ids_sha256"])

    return rows.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "first long, ids_sha256 string")


def _peel(stubs: DataFrame, low: int, stride: int) -> DataFrame:
    """All nodes deeper than ``low`` that the stubs pass through, and those at ``low`` without their own members.

    A stub is a sequence of turns with what is known of it: ``n``
    conversations, the ``first`` of them, the first that ends there (``end``)
    and the ``children``, ``leaves`` and ``saved`` tokens below it.
    """
    own = F.slice("path", low + 1, stride)
    each = stubs.select("*", _key_at(low, stride).alias("top"), own.alias("own"), F.posexplode(F.slice("sizes", low + 1, stride)).alias("k", "bytes"))
    last = F.col("k") == F.size("own") - 1
    at_end = lambda c: F.when(last, F.col(c))
    nodes = each.select(F.concat("top", F.slice("own", F.lit(1), F.col("k") + 1)).alias("node"), "*").groupBy("node").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.min(at_end("end")).alias("end"), F.max("bytes").alias("bytes"),
        F.max(~last | (F.col("children") > 0)).alias("inner"),
        *(F.coalesce(F.sum(at_end(c)), F.lit(0)).alias(c) for c in ("children", "leaves", "saved")),
    )
    above = F.size("node") - (2 if low else 0)
    up = nodes.select("*", F.explode(F.sequence(F.lit(0), above)).alias("up"))
    here, child = F.col("up") == 0, F.col("up") == 1
    return up.groupBy(F.slice("node", F.lit(1), F.size("node") - F.col("up")).alias("node")).agg(
        F.sum(F.when(here, F.col("n"))).alias("n"), F.min(F.when(here, F.col("first"))).alias("first"), F.min(F.when(here, F.col("end"))).alias("end"),
        F.sum(F.when(here, F.col("children")).when(child, 1).otherwise(0)).alias("children"),
        F.sum(F.when(F.col("inner"), F.col("leaves")).otherwise(1)).alias("leaves"),
        F.sum(F.col("saved") + (F.col("n") - 1) * F.col("bytes")).alias("saved"),
        F.sum(F.when(child, F.col("n"))).alias("n_below"), F.min(F.when(child, F.col("first"))).alias("first_below"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, stride: int = STRIDE) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has the columns conv_id (an integer), turn, role and text.  A
    conversation's turns are ordered by ``turn``, null first, and by a hash
    of their content where that is equal.  Null role or text is empty.
    Repeated rows are repeated turns.  ``conversations`` (conv_id) names
    conversations that count even if they have no turn.  Other columns are
    ignored.  Without any conversation there is no node.

    Returns for each node, which (conv_id, depth) identifies:

    - ``conv_id``: the smallest id of the conversations that start with it;
    - ``depth``: its number of turns;
    - ``parent_conv_id``: the ``conv_id`` of the node with one turn less;
    - ``n_convs``: the conversations that start with it;
    - ``n_children``, ``n_leaves``: nodes with one turn more, and nodes
      without any such in its subtree;
    - ``saved_tokens``: bytes of text that need not be processed again if
      each node of its subtree is processed once;
    - ``ends_sha256``: hash of the ascending, comma-joined ids of the
      conversations that end with it.
    """
    spark = turns.sparkSession
    path = work_path(spark, "sequences")
    _sequences(turns, conversations).write.parquet(path)
    members = spark.read.parquet(path)
    path = work_path(spark, "stubs")
    alone = members.groupBy("path", "sizes").agg(F.count("*").alias("n"), F.min("conv").alias("first"))
    zero = F.lit(0).cast("long")
    alone.select("*", F.col("first").alias("end"), *(zero.alias(c) for c in ("children", "leaves", "saved"))).write.parquet(path)
    ended = spark.read.parquet(path)
    deepest = ended.agg(F.max(F.size("path"))).first()[0] or 0

    found, surviving = [], ended.limit(0)
    for low in range(max(0, deepest - 1) // stride * stride, -1, -stride):
        stubs = ended.where(F.size("path").between(low + 1, low + stride)).unionByName(surviving)
        path = work_path(spark, "nodes")
        _peel(stubs, low, stride).write.parquet(path)
        nodes, top = spark.read.parquet(path), F.size("node") == (2 if low else 0)
        above = F.slice("node", F.lit(1), F.size("node") - 1)
        parent = F.when(F.size(above) == 2, above).otherwise(_key(above)) if low else _key(above)
        found.append(nodes.where(~top).select(
            _key(F.col("node")).alias("key"), parent.alias("parent"), (F.size("node") + (low - 2 if low else 0)).alias("depth"),
            "n", "first", "end", "children", "leaves", "saved",
        ))
        surviving = nodes.where(top).select("node", F.col("n_below").alias("n"), F.col("first_below").alias("first"), F.lit(None).cast("long").alias("end"), "children", "leaves", "saved")
        if low:
            cut = lambda c: F.slice(c, F.lit(1), F.lit(low)).alias(c)
            deeper = stubs.select(cut("path"), cut("sizes")).distinct()
            path = work_path(spark, "surviving")
            deeper.withColumn("node", _key_at(low, stride)).join(surviving, "node").select(ended.columns).write.parquet(path)
            surviving = spark.read.parquet(path)

    root = ended.where(F.size("path") == 0).select("n", "first", "end", "children", "leaves", "saved").unionByName(surviving.select("n", "first", "end", "children", "leaves", "saved"))
    root = root.agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.min("end").alias("end"), *(F.sum(c).alias(c) for c in ("children", "leaves", "saved"))).where("n > 0")
    none = F.array().cast("array<bigint>")
    found.append(root.select(_key(none).alias("key"), F.lit(None).cast("array<bigint>").alias("parent"), F.lit(0).alias("depth"), "n", "first", "end", "children", F.greatest("leaves", F.lit(1)).alias("leaves"), "saved"))
    path = work_path(spark, "trie")
    reduce(DataFrame.unionByName, found).write.parquet(path)
    nodes = spark.read.parquet(path)
    parents = nodes.where("children > 0").select(F.col("key").alias("parent"), F.col("first").alias("parent_first"), F.col("children").alias("among"))
    named = join_counted(nodes, parents, "parent", "among", "left").join(_hash_ids(members).withColumnRenamed("first", "end"), "end", "left")
    as_long = {"conv_id": "first", "depth": "depth", "parent_conv_id": "parent_first", "n_convs": "n", "n_children": "children", "n_leaves": "leaves", "saved_tokens": "saved"}
    return named.select(*(F.col(c).cast("long").alias(name) for name, c in as_long.items()), F.coalesce("ids_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
