import random

import numpy as np
import pyarrow as pa

from crashlens.llm.toxicity import distinct_words, fit_chain, score_toxicity
from tests.llm.helpers import empty_documents, odd_documents, words


def _labelled(n: int):
    """Made-up texts: a mild word marks the first category, and with a harsh one also the second."""
    rng, texts, labels = random.Random(2), [], []
    for _ in range(n):
        mild, harsh = rng.random() < 0.4, rng.random() < 0.5
        own = words(rng, 60) + ["silly"] * mild + ["nasty"] * harsh
        rng.shuffle(own)
        texts.append(" ".join(own))
        labels.append((int(mild), int(mild and harsh)))
    return texts, labels


def test_held_out_accuracy():
    texts, labels = _labelled(1200)
    _, predicted = fit_chain(distinct_words(pa.array(texts)), np.array(labels, float))
    assert ((predicted > 0.5) == np.array(labels)).mean(axis=0).min() > 0.97


def test_scores_all_rows_and_keeps_columns(spark):
    texts, labels = _labelled(400)
    docs = odd_documents(spark, [*texts, "a silly and nasty remark"])
    table = spark.createDataFrame([(k, *x) for k, x in enumerate(labels)] + [(1, None, 1)], "doc_id long, mild int, harsh int")
    out = score_toxicity(docs, table, ["mild", "harsh"], out_col="found")
    assert sorted(out.columns) == sorted(docs.columns)
    rows = {r.doc_id: r.found for r in out.collect()}
    assert len(rows) == docs.select("doc_id").distinct().count()
    assert rows[400][1] > 0.5 > rows[401][1]
    assert score_toxicity(empty_documents(spark), table, ["mild", "harsh"]).count() == 0
    assert score_toxicity(docs, table.limit(0), ["mild", "harsh"]).count() == docs.count()
