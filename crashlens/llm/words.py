"""Words of a batch of texts as NumPy arrays: bounds, 64-bit hashes and n-grams.

A word is a run of bytes of a given class.  All classes here keep every
non-ASCII byte inside words, so working on UTF-8 bytes and on characters
finds the same words.  Work arrays stay below a few megabytes whatever the
length of a text, since hashes are computed in blocks of whole words.
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

_BLOCK = 1 << 17
_SLICE_BYTES = 4 << 20

_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Everything but ASCII white space.
NOT_SPACE = ~_SPACES
#: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])

_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE[[c + 32 if 65 <= c <= 90 else c for c in range(256)]]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _BLOCK), _powers(_INVERSE, 2 * _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits are usable."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, most: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's bounds; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False, most: int | None = None) -> np.ndarray:
    """A 64-bit hash of each run of bytes, or of its first ``most``.  The runs are in order and do not overlap."""
    values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    out, k, n = np.empty(len(starts), np.uint64), 0, len(starts)
    while k < n:
        low = starts[k]
        stop = max(k + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        size = int(ends[stop - 1] - low)
        up, down = (_UP, _DOWN) if size <= len(_UP) else (_powers(_BASE, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low : low + size]] * up[:size], out=sums[1:])
        a, b = starts[k:stop] - low, ends[k:stop] - low
        b = b if most is None else np.minimum(b, a + most)
        out[k:stop] = (sums[b] - sums[a]) * down[a]
        k = stop
    return mix(out)


class Words:
    """Words of a column of texts.

    ``starts`` and ``ends`` are byte bounds in ``data``; the words of text i
    are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, kind: np.ndarray):
        self.data, self.bounds = utf8(column)
        inside = kind[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(inside))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def hashes(self, fold_case: bool = False, most: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``most`` bytes, with A-Z read as a-z if asked."""
        return run_hashes(self.data, self.starts, self.ends, fold_case, most)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on, as far as n words follow."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:size].copy()
    for k in range(1, n):
        out *= np.uint64(_BASE)
        out += hashes[k : k + size]
    return mix(out)


def marked(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n positions lie in any of the given runs."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return np.cumsum(steps[:-1]) > 0


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application, so that it need not be installed there."""
    if spark.sparkContext.applicationId not in _shipped:
        package = Path(__file__).parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(spark.sparkContext.applicationId)


def with_text_column(
    docs: DataFrame, text_col: str, out_col: str, schema: str,
    start: Callable[[], Callable[[pa.Array, pa.RecordBatch], dict[str, list | pa.Array]]],
    keep: Sequence[str] | None = None, using: Sequence[str] = (),
) -> DataFrame:
    """Add a struct column that is computed from whole texts in Arrow batches.

    ``start`` is called once in each task and returns the function that turns
    a column of texts, and a batch with the columns ``using``, into the
    fields of ``schema``.  All columns of ``docs`` stay, or those of ``keep``;
    an earlier column called ``out_col`` is replaced.  The input columns
    travel inside structs, so their names cannot clash with new ones.
    """
    ship_package(docs.sparkSession)
    keep = [c for c in (docs.columns if keep is None else keep) if c != out_col]
    text = F.col(f"`{text_col}`").cast("string")
    carried = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(keep) if c != text_col]
    sent = docs.select(
        F.struct(F.lit(0).alias("none"), *carried).alias("row"), text.alias("text"),
        F.struct(F.lit(0).alias("none"), *(F.col(f"`{c}`").alias(f"u{k}") for k, c in enumerate(using))).alias("using"),
    )
    returned = ["row", "text"] if text_col in keep else ["row"]
    made = sent.select(*returned, F.lit(None).cast(f"struct<{schema}>").alias("found")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, fields = start(), list(to_arrow_type(made["found"].dataType))
        for batch in batches:
            for part in slices(batch, "text"):
                given = [part.column("using").field(k + 1) for k in range(len(using))]
                got = compute(part.column("text"), pa.RecordBatch.from_arrays([part.column("row"), *given], ["row", *using]))
                arrays = [x.cast(f.type) if isinstance(x := got[f.name], pa.Array) else pa.array(x, f.type) for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in returned), pa.StructArray.from_arrays(arrays, fields=fields)], [*returned, "found"]
                )

    out = sent.mapInArrow(run, made)
    columns = [F.col("text") if c == text_col else F.col(f"row.c{k}") for k, c in enumerate(keep)]
    return out.select(*(x.alias(c) for x, c in zip(columns, keep)), F.col("found").alias(out_col))
