import random

import pyarrow as pa

from crashlens.llm.similar import keep_first_of_each_class, least_matches, near_duplicates, shingle_sets
from tests.llm.helpers import empty_documents, odd_documents, words


def _near(rng: random.Random) -> list[str]:
    texts = []
    for _ in range(12):
        base = words(rng, rng.randint(20, 150))
        for _ in range(rng.randint(1, 12)):
            own = list(base)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    return texts


def _plain(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Brute force over all pairs: class id and number of links of each row."""
    sets = []
    for _, text in rows:
        own = (text or "").split()
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    links = [{j for j, b in enumerate(sets) if j != i and (a == b or 5 * len(a & b) >= 4 * len(a | b))} for i, a in enumerate(sets)]
    out = {}
    for i in range(len(rows)):
        group, new = set(), {i}
        while new:
            group |= new
            new = {j for k in new for j in links[k]} - group
        out[i] = (min(rows[j][0] for j in group), len(links[i]))
    return out


def test_equals_all_pairs_also_with_small_blocks(spark):
    docs = odd_documents(spark, _near(random.Random(8)))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = sorted((rows[i][0], *x) for i, x in _plain([(k, t and t.replace("\u2028", "_")) for k, t in rows]).items())
    for block in (256, 3):
        got = near_duplicates(docs, block=block).collect()
        assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == expected
        assert sum(r.is_first for r in got) == len({r.class_id for r in got})


def test_one_row_of_each_class_stays_with_all_columns(spark):
    docs = odd_documents(spark, _near(random.Random(9)))
    kept = keep_first_of_each_class(docs)
    assert kept.columns == docs.columns
    firsts = {r.class_id for r in near_duplicates(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(firsts)
    assert keep_first_of_each_class(empty_documents(spark)).count() == 0


def test_pruning_keeps_what_may_reach_the_threshold():
    assert least_matches(16, 0.8, 1e-7) < 0.8 * 16 - 6
    assert least_matches(128, 0.8, 1e-7) > 64


def test_short_texts_are_one_shingle():
    assert [len(s) for s in shingle_sets(pa.array(["a b", "a b c d e f", "", None, "a b"]))] == [1, 2, 0, 0, 1]
