import hashlib
import random
from collections import defaultdict

import pytest

from crashlens.llm.conversations import conversation_trie

# All turns here are made up for the tests.
COLUMNS = "conv_id long, turn long, role string, text string, n long"


def _plain(rows: list[tuple], more: list[int] = ()) -> list[tuple]:
    """Brute force: every prefix of every conversation in a dictionary."""
    talks = {c: [] for c in more}
    for conv, turn, role, text, _ in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        turns = tuple(x[2:] for x in sorted(talks[conv]))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node: tuple) -> tuple[int, int]:
        below = [totals(x) for x in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(x[0] for x in below) or 1, own + sum(x[1] for x in below)

    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    return sorted(
        (members[x][0], len(x), members[x[:-1]][0] if x else -1, len(members[x]), len(children[x]), *totals(x), digest(x)) for x in members
    )


def _rows(trie) -> list[tuple]:
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.collect())


@pytest.mark.parametrize("stride", [16, 3])
def test_equals_a_trie_of_dictionaries(spark, stride):
    rng, rows = random.Random(5), []
    for conv in range(90):
        start = [rng.choice("abc") for _ in range(rng.choice([0, 1, 2, 3, 6, 7]))]
        for turn, text in enumerate(start + ["é" * rng.randint(0, 2)] * rng.randint(1, 3)):
            rows.append((conv * 700, turn, rng.choice(["user", "user", None]), text or None, 0))
    rows += [(5, None, "user", "first", 0), (5, 1, "user", "a", 0), (5, 1, "user", "a", 0)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, COLUMNS)
    more = spark.createDataFrame([(0,), (-4,), (8,)], "conv_id long")
    trie = conversation_trie(turns, more, stride)
    assert _rows(trie) == _plain(rows, [0, -4, 8])


def test_long_conversations_that_share_all_but_the_end(spark):
    rows = [(conv, turn, "user", f"t{turn}", 0) for conv in range(4) for turn in range(50 - conv)] + [(3, 99, "user", "other", 0)]
    assert _rows(conversation_trie(spark.createDataFrame(rows, COLUMNS))) == _plain(rows)


def test_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert conversation_trie(none).count() == 0
    only = conversation_trie(none, spark.createDataFrame([(7,), (9,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(7, 0, None, 2, 0, 1, 0)]
