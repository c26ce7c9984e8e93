import random
import re

from crashlens.llm.decontaminate import find_benchmark_passages
from tests.llm.helpers import empty_documents, odd_documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _plain(text, items):
    own, hit, found = _words(text), set(), set()
    for item, passage in items:
        window = _words(passage)
        n = min(13, len(window))
        runs = {tuple(window[k : k + n]) for k in range(len(window) - n + 1)} if n else set()
        for k in range(len(own) - n + 1):
            if tuple(own[k : k + n]) in runs:
                hit |= set(range(k, k + n))
                found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(own)


def test_equals_brute_force_in_one_block_and_in_many(spark):
    rng = random.Random(7)
    items = [(k, " ".join(words(rng, rng.choice([2, 5, 13, 14, 40])))) for k in range(12)] + [(3, "x y z"), (None, "p q r"), (50, None), (51, " - ")]
    texts = []
    for _ in range(60):
        own = words(rng, rng.randint(0, 200))
        for _, passage in rng.sample(items[:14], 2):
            cut = passage.upper().split()[: rng.choice([12, 13, 50])]
            at = rng.randint(0, len(own))
            own[at:at] = cut
        texts.append(rng.choice([" ", ", "]).join(own))
    docs, benchmark = odd_documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    for most in (500_000, 40):
        rows = find_benchmark_passages(docs, benchmark, out_col="found", block_words=most).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r.found.n_words, r.found.n_hit, r.found["items"], r.found.contaminated) == _plain(r.text, items)
            assert sum(len(_words(r.text[s.start : s.end])) for s in r.found.spans) == r.found.n_hit
    assert find_benchmark_passages(empty_documents(spark), benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).where("passages.contaminated").count() == 0
