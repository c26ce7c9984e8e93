import math
import random
import re
from collections import Counter

import numpy as np

from crashlens.llm.search import best_of_run, search
from tests.llm.helpers import empty_documents, odd_documents, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _split(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]


def _plain(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Brute force: the score of every document for every query."""
    bags = [(i, Counter(_split(t))) for i, t in docs]
    total, n_docs = sum(sum(b.values()) for _, b in bags), sum(bool(b) for _, b in bags)
    frequency, out = Counter(t for _, b in bags for t in b), []
    wanted = {}
    for query, text in queries:
        wanted.setdefault(query, set()).update(_split(text))
    for query, terms in wanted.items():
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms if t in bag)
            if score > 0:
                scores.append((-score, doc))
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_scores_of_all_documents(spark):
    rng = random.Random(4)
    known = words(rng, 60)
    make = lambda n: " ".join(x.upper() if rng.random() < 0.1 else x for x in rng.choices(known, [1 / (k + 1) for k in range(60)], k=n))
    docs = odd_documents(spark, [make(rng.choice([1, 5, 40, 200])) for _ in range(400)] + ["Ä ä", "same words", "words, same"])
    queries = [(k, make(rng.randint(1, 30))) for k in range(25)] + [(3, "same"), (90, None), (91, "?"), (92, "nowhere"), (93, "ä same words")]
    expected = _plain([(r.doc_id, r.text) for r in docs.collect()], queries, 10)
    items = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, search(docs, items).collect())) == expected
    assert sorted(map(tuple, search(docs.repartition(5), items, block=100).collect())) == expected
    assert sorted(map(tuple, search(docs, items, k=500).collect())) == _plain([(r.doc_id, r.text) for r in docs.collect()], queries, 500)


def test_nothing_to_search_or_to_find(spark):
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert search(empty_documents(spark), items).count() == 0
    assert search(odd_documents(spark), items.limit(0)).count() == 0


def test_lists_are_looked_up_only_where_they_matter():
    rng = np.random.default_rng(1)
    for _ in range(300):
        lists = [(np.sort(rng.choice(60, n, replace=False)), rng.integers(1, high, n)) for n, high in zip(rng.integers(1, 60, 5), (3, 9, 9, 40, 200))]
        sums = np.zeros(60, np.int64)
        for docs, values in lists:
            sums[docs] += values
        least = int(rng.integers(1, 150))
        expected = sorted((-s, d) for d, s in enumerate(sums.tolist()) if s >= least)[:5]
        docs, found = best_of_run(lists, 5, least, 12)
        assert [(-s, d) for d, s in zip(docs.tolist(), found.tolist())] == expected
