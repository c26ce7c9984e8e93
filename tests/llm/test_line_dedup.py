import random

from crashlens.llm.line_dedup import line_fingerprints, remove_repeated_passages
from tests.llm.helpers import empty_documents, odd_documents, words


def _plain(texts: list[str], least: int = 50) -> list[str]:
    """Brute force: drop every line inside a run of whole lines of ``least`` words that occurs at an earlier place."""
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n")
        sizes, gone = [len(x.split()) for x in lines], set()
        for a in range(len(lines)):
            total = 0
            for b in range(a, len(lines)):
                total += sizes[b]
                if total >= least:
                    run = tuple(lines[a : b + 1])
                    if run in seen:
                        gone |= set(range(a, b + 1))
                    seen.add(run)
        out.append([x for k, x in enumerate(lines) if k not in gone])
    return ["\n".join(x) for x in out]


def test_equals_brute_force_over_all_runs(spark):
    rng = random.Random(3)
    passages = [[" ".join(words(rng, rng.choice([1, 9, 30, 70]))) for _ in range(rng.randint(1, 12))] for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [line for _ in range(rng.randint(0, 3)) for line in [*rng.choice(passages), " ".join(words(rng, 20))]]
        texts.append("\n".join([" ".join(words(rng, 5)), *parts]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert [got[k].rstrip("\n") for k in range(len(texts))] == [x.rstrip("\n") for x in _plain(texts)]
    assert any(got[k] != t for k, t in enumerate(texts))


def test_short_common_lines_stay_and_odd_rows_are_kept(spark):
    docs = odd_documents(spark, ["All rights reserved.\nfirst", "All rights reserved.\nsecond"])
    out = remove_repeated_passages(docs, out_col="found")
    assert out.columns == ["doc_id", "text", "lang", "row", "found"]
    assert sorted(map(str, out.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    assert remove_repeated_passages(empty_documents(spark)).count() == 0


def test_a_copy_becomes_empty(spark):
    text = "\n".join(" ".join(words(random.Random(k), 30)) for k in range(4))
    out = remove_repeated_passages(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in out] == [(text, 0), ("", 4)]


def test_few_lines_are_fingerprints_and_every_window_has_one(spark):
    rng = random.Random(7)
    texts = ["\n".join(" ".join(words(rng, 10)) for _ in range(60)) for _ in range(20)]
    marks = line_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sum(len(r.windows) for r in marks) == 20 * 56  # a window has five lines
    assert len(marks) < 0.45 * 20 * 60
    for doc in range(20):
        places = sorted(r.own.line for r in marks if r.id == doc)
        assert max(b - a for a, b in zip([-1, *places], [*places, 60])) <= 5
