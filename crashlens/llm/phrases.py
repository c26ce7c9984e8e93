"""Fingerprints of whole texts from the phrases that a compressor finds in them.

A text is parsed the way Lempel and Ziv's dictionary coder does it: each
phrase is the longest one known so far, plus the next byte.  Texts that would
compress well together share many phrases.  The fingerprint holds the
smallest hashes of the set of phrases, and the share of common ones among the
smallest of two texts estimates how alike the sets are (their Jaccard
similarity), without looking at the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import run_hashes, with_text_column

#: Hashes in a fingerprint.  The likeness of two has a standard error of at most 0.05.
HASHES = 128
#: Bytes after which the dictionary starts anew, so that very long texts need no more memory.
BLOCK = 1 << 20

_DIGITS = 8


class Parse:
    """A parse that can be copied and carried on, so that texts which start alike share the work."""

    def __init__(self, block: int = BLOCK):
        self.block, self.at = block, 0
        #: The phrases so far in order, the bytes after the last one, and the sizes of phrases that are forgotten.
        self.known: dict[str, None] = {}
        self.rest, self.sizes = "", []

    def copy(self) -> Parse:
        other = Parse(self.block)
        other.known, other.rest, other.sizes, other.at = self.known.copy(), self.rest, self.sizes.copy(), self.at
        return other

    def read(self, text: bytes) -> Parse:
        """Go on with more bytes of the text."""
        known, now, low = self.known, self.rest, 0
        while low < len(text):
            high = low + self.block - self.at % self.block
            for byte in text[low:high].decode("latin-1"):  # a character for each byte
                now += byte
                if now not in known:
                    known[now] = None
                    now = ""
            self.at, low = self.at + len(text[low:high]), high
            if self.at % self.block == 0:
                self.sizes += map(len, known)
                known.clear()
        self.rest = now
        return self

    def bounds(self) -> np.ndarray:
        """Where the phrases begin and end.  The last one may repeat an earlier phrase."""
        own = np.fromiter(map(len, self.known), np.int64, len(self.known))
        return np.cumsum(np.concatenate([[0], np.array(self.sizes, np.int64), own, [len(self.rest)] if self.rest else []]), dtype=np.int64)


def _digits(text: bytes, parse: Parse, hashes: int) -> str:
    bounds = parse.bounds()
    found = run_hashes(np.frombuffer(text, np.uint8), bounds[:-1], bounds[1:])
    ordered = np.sort((found >> np.uint64(32)).astype(np.uint32))
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]
    return ordered[new][:hashes].astype(">u4").tobytes().hex()


def _same_start(a: bytes, b: bytes) -> int:
    """How many leading bytes two texts share."""
    n = min(len(a), len(b))
    other = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(other.argmax()) if other.any() else n


def fingerprints(texts: Sequence[bytes], hashes: int = HASHES) -> list[str]:
    """For each text the smallest 32-bit hashes of its phrases in ascending order, as hexadecimal digits.

    Texts are parsed together with the first one as far as they start like it.
    """
    first = texts[0]
    shared = {k: _same_start(first, text) for k, text in enumerate(texts[1:], 1)}
    out, parse = [""] * len(texts), Parse()
    for k, length in sorted(shared.items(), key=lambda x: x[1]):
        parse.read(first[parse.at : length])
        out[k] = _digits(texts[k], parse.copy().read(texts[k][length:]), hashes)
    out[0] = _digits(first, parse.read(first[parse.at :]), hashes)
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str], keep: Sequence[str] | None = None, hashes: int = HASHES) -> DataFrame:
    """Add the fingerprint of each text column that ``columns`` maps to a new name.

    Null and empty texts have an empty fingerprint.  Equal texts have equal
    ones; a text that the row before has too is not parsed again.  All
    columns of ``docs`` stay, or those of ``keep``; earlier columns with a
    new name are replaced.
    """
    first, *others = columns
    keep = [c for c in (docs.columns if keep is None else keep) if c not in columns.values()]
    made = "found_" + "_".join(docs.columns)

    def start():
        def compute(texts: pa.Array, batch: pa.RecordBatch) -> dict:
            rows, before = [], {}
            for row in zip(*(x.cast(pa.large_binary()) for x in (texts, *(batch.column(c) for c in others)))):
                row = [text.as_py() or b"" for text in row]
                if new := [text for text in dict.fromkeys(row) if text not in before]:
                    before |= zip(new, fingerprints(new, hashes))
                before = {text: before[text] for text in row}
                rows.append([before[text] for text in row])
            return {f"f{k}": [row[k] for row in rows] for k in range(len(columns))}

        return compute

    fields = ", ".join(f"f{k} string" for k in range(len(columns)))
    found = with_text_column(docs, first, made, fields, start, keep, others)
    return found.select(*(F.col(f"`{c}`") for c in keep), *(F.col(f"`{made}`.f{k}").alias(c) for k, c in enumerate(columns.values())))


def likeness(a: Column, b: Column, hashes: int = HASHES) -> Column:
    """The estimated share of common phrases, 0 to 1, from two fingerprints; two empty texts are alike."""
    listed = lambda x: F.regexp_extract_all(x, F.lit(f".{{{_DIGITS}}}"), F.lit(0))
    smallest = F.slice(F.array_sort(F.array_union(listed(a), listed(b))), 1, hashes)
    common = F.size(F.array_intersect(F.array_intersect(listed(a), listed(b)), smallest))
    return F.when(a == b, 1.0).otherwise(common / F.size(smallest))
