"""Ranked lexical search: the best documents for each of many queries, over all documents.

The score is BM25 (k1 = 0.8, b = 0.9) in whole numbers, so it is the same in
whatever order the parts are added.

1. One pass over the texts keeps, for each document, its length and how often
   it holds which query term.  Document frequencies come from that table.
2. Each task turns runs of documents into inverted lists and searches them
   with a mix of the two classic ways.  The short lists of a query are added
   up term at a time into accumulators.  These then act as one more list, with
   their highest sum as its bound, in a document-at-a-time search over the
   long lists: lists that together cannot lift a document into the best ``k``
   propose no documents and are only looked up, by binary search, for those
   that still can.
3. The best ``k`` of every task are ranked together.

A task holds one run of documents and ``k`` documents for each query.  Very
large query sets are searched in blocks, each with a pass of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.words import ALPHANUMERIC, Words, ship_package, with_text_column
from crashlens.session import work_path

#: Distinct terms of queries that executors hold at once, at most, up to one query's.
BLOCK = 2_000_000
#: A list is short if it names less than one in so many documents of its run.
SHORT = 16


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every term, and the number of terms in each row."""
    words = Words(texts, ALPHANUMERIC)
    sizes = np.diff(words.first)
    return words.hashes(fold_case=True), np.repeat(np.arange(len(texts)), sizes), sizes


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """Values with ascending row numbers as one list for each of ``n`` rows."""
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32), values)


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct rows (query, term) with the hashes of each query's terms."""

    def start():
        def compute(texts: pa.Array, _: pa.RecordBatch) -> dict:
            hashes, rows, _ = _terms(texts)
            return {"terms": _lists(rows, hashes.view(np.int64), len(texts))}

        return compute

    named = queries.select(F.col(f"`{id_col}`").alias("query"), F.col(f"`{text_col}`").alias("text"))
    found = with_text_column(named, "text", "found", "terms array<long>", start, ["query"])
    return found.select("query", F.explode("found.terms").alias("term")).distinct()


def _postings(docs: DataFrame, id_col: str, text_col: str, vocabulary) -> DataFrame:
    """Rows (id, n, terms, counts): a document's length and its terms of the sorted vocabulary, by number."""

    def start():
        known = vocabulary.value

        def compute(texts: pa.Array, _: pa.RecordBatch) -> dict:
            hashes, rows, sizes = _terms(texts)
            places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[places] == hashes
            pairs, counts = np.unique(rows[hit] * len(known) + places[hit], return_counts=True)
            own = pairs // len(known)
            return {"n": sizes, "terms": _lists(own, pairs % len(known), len(texts)), "counts": _lists(own, counts, len(texts))}

        return compute

    named = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return with_text_column(named, "text", "found", "n long, terms array<int>, counts array<int>", start, ["id"]).select("id", "found.*")


def _added(docs: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ascending documents of some lists and each one's sum."""
    every = np.concatenate(docs)
    order = np.argsort(every, kind="stable")
    every = every[order]
    firsts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[firsts], np.add.reduceat(np.concatenate(values)[order], firsts)


def best_of_run(lists: list[tuple[np.ndarray, np.ndarray]], k: int, least: int, short: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums of at least ``least``, and these sums.

    ``lists`` holds ascending document numbers with values above 0.  Lists of
    up to ``short`` documents are added up first.  Of equal sums the smaller
    document number wins.
    """
    few = [x for x in lists if len(x[0]) <= short]
    lists = [x for x in lists if len(x[0]) > short]
    if few:
        lists.append(_added(*map(list, zip(*few))))
    lists.sort(key=lambda x: int(x[1].max()))
    bounds = np.cumsum([int(x[1].max()) for x in lists])  # what a document in none but the first lists can reach
    looked_up = int(np.searchsorted(bounds, least))
    if looked_up == len(lists):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    docs, sums = _added(*map(list, zip(*lists[looked_up:])))
    for i in range(looked_up - 1, -2, -1):
        if len(sums) > k:  # k documents reach this already
            least = max(least, int(np.partition(sums, -k)[-k]))
        stay = sums + (bounds[i] if i >= 0 else 0) >= least
        docs, sums = docs[stay], sums[stay]
        if i >= 0:
            own, values = lists[i]
            at = np.minimum(np.searchsorted(own, docs), len(own) - 1)
            sums = sums + np.where(own[at] == docs, values[at], 0)
    best = np.lexsort((docs, -sums))[:k]
    return docs[best], sums[best]


def _searcher(sent, n_docs: int, n_terms: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries, names = sent.value
        best: list[list[tuple]] = [[] for _ in queries]
        kind = None
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("id"), null_placement="at_start"))
            ids, kind = batch.column("id"), batch.column("id").type
            # Python's integers: the product may have more than 64 bits
            m = np.array([10 + 90 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], np.int64)
            listed = batch.column("terms")
            docs = np.repeat(np.arange(len(batch)), pc.list_value_length(listed).to_numpy(zero_copy_only=False))
            terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            order = np.argsort(terms, kind="stable")
            docs, terms, counts = docs[order], terms[order], counts[order]
            values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * m[docs]))
            docs, terms, values = docs[values > 0], terms[values > 0], values[values > 0]
            held, firsts = np.unique(terms, return_index=True)
            ends = np.append(firsts[1:], len(terms))
            for own, query in zip(best, queries):
                places = np.minimum(np.searchsorted(held, query), max(0, len(held) - 1))
                places = places[held[places] == query] if len(held) else places[:0]
                lists = [(docs[firsts[p] : ends[p]], values[firsts[p] : ends[p]]) for p in places]
                if lists:
                    found, sums = best_of_run(lists, k, -own[-1][0] if len(own) == k else 1, len(batch) // SHORT)
                    own += [(-s, i is not None, i) for s, i in zip(sums.tolist(), ids.take(pa.array(found)).to_pylist())]
                    own.sort()
                    del own[k:]
        rows = [(q, i, -s) for q, own in enumerate(best) for s, _, i in own]
        if rows:
            number, ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(number)), pa.array(ids, kind), pa.array(scores, pa.int64())], ["query", "id", "score"])

    return search


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id: str = "item_id", query_text: str = "text", block: int = BLOCK,
) -> DataFrame:
    """The ``k`` best documents for each query: its id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z
    read as a-z.  A document needs a score above 0, so a query may get fewer
    than ``k`` or none.  Equal scores are ranked by ascending id, null first.
    Null and empty texts have no terms and do not count as documents.
    Repeated rows are documents of their own.  Queries with an equal id are
    one query with the terms of all.
    """
    spark = docs.sparkSession
    path = work_path(spark, "queries")
    query_terms(queries, query_id, query_text).write.parquet(path)
    wanted = spark.read.parquet(path)
    ship_package(spark)
    blocks, out = max(1, math.ceil(wanted.count() / block)), None
    for number in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).orderBy("query").toArrow()  # about ``block`` rows
        known, terms = np.unique(rows.column("term").to_numpy().view(np.uint64), return_inverse=True)
        path = work_path(spark, "postings")
        if len(known):
            _postings(docs, id_col, text_col, spark.sparkContext.broadcast(known)).write.parquet(path)
        else:
            docs.select(F.col(f"`{id_col}`").alias("id"), F.lit(0).cast("long").alias("n"), *(F.array().cast("array<int>").alias(c) for c in ("terms", "counts"))).limit(0).write.parquet(path)
        postings = spark.read.parquet(path)
        n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row for each term of the block
        frequency = np.zeros(len(known), np.int64)
        frequency[held.column("term").to_numpy()] = held.column("count").to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
        names, firsts = _runs(rows.column("query").combine_chunks())
        sent = spark.sparkContext.broadcast((weights, np.split(terms, firsts[1:]) if len(firsts) else [], names))
        schema = f"query {wanted.schema['query'].dataType.simpleString()}, id {postings.schema['id'].dataType.simpleString()}, score long"
        found = postings.where("n > 0").mapInArrow(_searcher(sent, n_docs, max(1, n_terms), k), schema)
        out = found if out is None else out.union(found)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = out.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _runs(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values of an ordered array, once each, and where each one starts."""
    runs = pc.run_end_encode(values)
    return runs.values, np.concatenate([[0], runs.run_ends.to_numpy()[:-1]]).astype(np.int64) if len(values) else np.empty(0, np.int64)
