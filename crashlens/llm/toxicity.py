"""Toxicity by a classifier chain.

The categories are predicted one after the other by linear models on the
words and word beginnings of a text.  Each model also sees the probabilities of the categories
before it.  In training these come from models that have not seen the row
(out-of-fold predictions), so a later model learns how far to trust them.

The models are fitted on at most ``sample`` labelled documents, chosen by a
hash of their id.  Each keeps only words whose share differs clearly between
the two labels, by their 64-bit hash, so rare words of new texts cannot hit
a weight by chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.logistic import SparseRows, chances, fit_logistic
from crashlens.llm.words import ALPHANUMERIC, Words, with_text_column

SAMPLE = 10_000
FOLDS = 5
#: Standard errors by which a word's share must differ between the labels.
CLEAR = 5.0
#: Bytes of the word beginnings that count as words too, so that inflected forms are known.
BEGINNINGS = (6, 7, 8)


def distinct_words(texts: pa.Array) -> list[np.ndarray]:
    """The distinct lower-cased words and word beginnings of each text, as sorted hashes."""
    words = Words(texts, ALPHANUMERIC)
    hashes = np.stack([words.hashes(fold_case=True, most=n) for n in (None, *BEGINNINGS)])
    return [np.unique(hashes[:, a:b]) for a, b in zip(words.first[:-1], words.first[1:])]


@dataclass
class Link:
    """The model of one category."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, rows: Sequence[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        known = SparseRows([_places(self.words, r) for r in rows])
        return chances(known.sums(self.weights) + earlier @ self.earlier + self.bias)


def _places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    at = np.searchsorted(known, words)
    return at[known[np.minimum(at, len(known) - 1)] == words] if len(known) else at[:0]


def _fit(rows: Sequence[np.ndarray], labels: np.ndarray, earlier: np.ndarray) -> Link:
    every = np.concatenate([*rows, np.empty(0, np.uint64)])
    words, places = np.unique(every, return_inverse=True)
    positive, n1 = np.bincount(places, np.repeat(labels, [len(r) for r in rows]), len(words)), max(1, labels.sum())
    total, n0 = np.bincount(places, minlength=len(words)), max(1, len(labels) - labels.sum())
    share, pooled = positive / n1 - (total - positive) / n0, (total + 1) / (n0 + n1 + 2)
    words = words[(np.abs(share) > CLEAR * np.sqrt(pooled * (1 - pooled) * (1 / n0 + 1 / n1))) & (total >= 5)]
    weights, on_earlier, bias = fit_logistic(SparseRows([_places(words, r) for r in rows]), labels, len(words), earlier)
    return Link(words, weights, on_earlier, bias)


def fit_chain(rows: Sequence[np.ndarray], labels: np.ndarray, folds: int = FOLDS) -> tuple[list[Link], np.ndarray]:
    """Fit one model for each column of ``labels``; also returns the out-of-fold predictions."""
    chain, earlier, fold = [], np.zeros((len(rows), 0)), np.arange(len(rows)) % folds
    for own in labels.T:
        chain.append(_fit(rows, own, earlier))
        held_out = np.zeros(len(rows))
        for k in range(folds):
            out = fold == k
            model = _fit([r for r, x in zip(rows, out) if not x], own[~out], earlier[~out])
            held_out[out] = model.predict([r for r, x in zip(rows, out) if x], earlier[out])
        earlier = np.column_stack([earlier, held_out])
    return chain, earlier


def labelled_words(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str, text_col: str, sample: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct words and labels of at most ``sample`` labelled documents, in order of a hash of the id."""
    known = labels.select(F.col(id_col).alias("id"), *(F.col(c).cast("double").alias(f"y{k}") for k, c in enumerate(categories))).dropna().dropDuplicates(["id"])
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")  # at most ``sample`` rows

    def start():
        return lambda texts, _: {"words": pa.array([r.view(np.int64) for r in distinct_words(texts)], pa.list_(pa.int64()))}

    texts = texts.withColumn("place", F.xxhash64("id"))
    names = ["id", "place", *(f"y{k}" for k in range(len(categories)))]
    found = with_text_column(texts, "text", "found", "words array<long>", start, names).select(*names, "found.words").toArrow()
    order = np.argsort(found.column("place").to_numpy(), kind="stable")
    words = found.column("words").combine_chunks()
    rows = [words[int(i)].values.to_numpy().view(np.uint64) for i in order]
    return rows, np.column_stack([found.column(c).to_numpy()[order] for c in names[2:]])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
    out_col: str = "toxicity", keep: Sequence[str] | None = None, sample: int = SAMPLE,
) -> DataFrame:
    """Add an array with the probability of each category, in the order of ``categories``.

    ``labels`` holds the id and one 0/1 column for each category; rows with a
    null are not used.  The last category is usually the one to decide on.
    Null and empty texts have no words and get the probability of a text
    about which nothing is known.  Repeated rows get equal scores.  Without
    labelled documents every probability is near 0.  All columns of ``docs``
    stay, or those of ``keep``; an earlier column ``out_col`` is replaced.
    """
    chain, _ = fit_chain(*labelled_words(docs, labels, categories, id_col, text_col, sample))

    def start():
        def score(texts: pa.Array, _: pa.RecordBatch) -> dict:
            rows, found = distinct_words(texts), np.zeros((len(texts), 0))
            for link in chain:
                found = np.column_stack([found, link.predict(rows, found)])
            return {"p": pa.array(list(found), pa.list_(pa.float64()))}

        return score

    scored = with_text_column(docs, text_col, out_col, "p array<double>", start, keep)
    return scored.withColumn(out_col, F.col(f"`{out_col}`.p"))
