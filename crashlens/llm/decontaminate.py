"""Find and remove passages of benchmark texts in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  Every 13 consecutive words of a benchmark item form a window;
an item of fewer words is one window.  The items are broadcast in blocks of
at most ``block_words`` words, so what an executor holds is bounded however
many items there are; each block costs one more pass over the documents and
no shuffle.  Tasks look up the hash of every document window in the set of
benchmark windows, and a hit counts only after its words have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import ALPHANUMERIC, Words, marked, ngrams, with_text_column
from crashlens.session import work_path

WINDOW = 13
BLOCK_WORDS = 500_000

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SCHEMA = (
    "n_words long, hits array<struct<start:int,n:int,items:array<string>>>, n_hit long, "
    "items array<string>, spans array<struct<start:int,end:int>>"
)


def _folded(words: Words, k: int, n: int) -> list[bytes]:
    return [words.data[a:b].tobytes().translate(_FOLD) for a, b in zip(words.starts[k : k + n], words.ends[k : k + n])]


def _blocks(benchmark: DataFrame, window: int, most: int) -> Iterator[list[tuple[str, int, list[bytes]]]]:
    """Items as (id, window length, words), in lists of at most ``most`` words; long items are cut with overlap."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        words = Words(pa.array([text], pa.string()), ALPHANUMERIC)
        n = min(window, len(words.starts))
        for k in range(0, max(0, len(words.starts) - n + 1), most):
            piece = _folded(words, k, min(most + n - 1, len(words.starts) - k)) if n else []
            if not piece:
                continue
            if size and size + len(piece) > most:
                yield block
                block, size = [], 0
            block.append((item, n, piece))
            size += len(piece)
    yield block


def _finder(block: Broadcast, earlier: str | None):
    """Finds the block's windows and adds them to the hits in the column ``earlier``."""

    def start():
        places: dict[int, dict[int, list]] = {}
        for item, n, piece in block.value:
            grams = ngrams(Words(pa.array([b" ".join(piece).decode()]), ALPHANUMERIC).hashes(), n)
            for k, h in enumerate(grams.view(np.int64).tolist()):
                places.setdefault(n, {}).setdefault(h, []).append((item, piece[k : k + n]))
        known = {n: np.array(sorted(x), np.int64) for n, x in places.items()}

        def find(texts: pa.Array, part: pa.RecordBatch) -> dict:
            words = Words(texts, ALPHANUMERIC)
            hashes, size = words.hashes(fold_case=True), len(texts)
            hits = [list(x) for x in part.column(earlier).field("hits").to_pylist()] if earlier else [[] for _ in range(size)]
            for n, sorted_hashes in known.items():
                grams = ngrams(hashes, n).view(np.int64)
                slots = np.minimum(np.searchsorted(sorted_hashes, grams), len(sorted_hashes) - 1)
                at = np.flatnonzero(sorted_hashes[slots] == grams)
                rows = np.searchsorted(words.first, at, "right") - 1
                inside = at + n <= words.first[rows + 1]
                for k, row in zip(at[inside].tolist(), rows[inside].tolist()):
                    run = _folded(words, k, n)
                    if same := [item for item, piece in places[n][int(grams[k])] if piece == run]:
                        items = sorted({item for item in same if item is not None})
                        hits[row].append({"start": k - int(words.first[row]), "n": n, "items": items})
            inside = [_inside(own, int(words.first[r + 1] - words.first[r])) if own else None for r, own in enumerate(hits)]
            return {
                "n_words": np.diff(words.first).tolist(),
                "hits": hits,
                "n_hit": [0 if x is None else int(x.sum()) for x in inside],
                "items": [sorted({i for x in own for i in x["items"]}) for own in hits],
                "spans": [[] if x is None else _character_spans(words, r, x) for r, x in enumerate(inside)],
            }

        return find

    return start


def _inside(hits: list[dict], size: int) -> np.ndarray:
    return marked(np.array([x["start"] for x in hits]), np.array([x["n"] for x in hits]), size)


def _character_spans(words: Words, row: int, inside: np.ndarray) -> list[dict]:
    """Runs of hit words as character positions in the text, end exclusive."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
    first, low = words.first[row], words.bounds[row]
    heads = np.concatenate([[0], np.cumsum((words.data[low : words.bounds[row + 1]] & 0xC0) != 0x80)])
    return [
        {"start": int(heads[words.starts[first + a] - low]), "end": int(heads[words.ends[first + b - 1] - low])}
        for a, b in zip(edges[::2], edges[1::2])
    ]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    out_col: str = "passages", keep: list[str] | None = None, window: int = WINDOW, least_percent: int = 5, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add a struct column with the benchmark passages in each document.

    Its fields are ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (ids of the items with an occurring window, as sorted
    strings), ``spans`` (characters of the hit passages) and ``contaminated``
    (at least one hit, and hits are ``least_percent`` of the words or more).

    Null and empty texts have no words and are never contaminated, nor is
    anything if the benchmark has no words.  Repeated rows are judged alike.
    Items without an id count for hits but are not listed.  All columns of
    ``docs`` stay, or those named in ``keep``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).cast("string"), F.col(item_text_col).cast("string"))
    keep = [c for c in (docs.columns if keep is None else keep) if c != out_col]
    out, earlier = docs, None
    for block in _blocks(items, window, block_words):
        if earlier:  # so that executors hold one block at a time
            path = work_path(spark, "passages")
            out.write.parquet(path)
            out = spark.read.parquet(path)
        finder, using = _finder(spark.sparkContext.broadcast(block), earlier), [earlier] if earlier else []
        out = with_text_column(out, text_col, out_col, _SCHEMA, finder, dict.fromkeys([*keep, text_col]), using)
        earlier = out_col
    found = F.col(f"`{out_col}`")
    judged = (found.n_hit > 0) & (100 * found.n_hit >= least_percent * found.n_words)
    return out.select(
        *(F.col(f"`{c}`") for c in keep),
        F.struct(found.n_words.alias("n_words"), found.n_hit.alias("n_hit"), found["items"].alias("items"), found.spans.alias("spans"), judged.alias("contaminated")).alias(out_col),
    )
