import random
import re

from crashlens.llm.credentials import KINDS, find_secrets
from tests.llm.helpers import empty_documents, odd_documents, words

# All credentials here are random strings made up for the tests.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _plain(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def _texts(rng: random.Random) -> list[str]:
    make = lambda letters, n: "".join(rng.choices(letters, k=n))
    kinds = [
        lambda: f'{rng.choice(["Password", "api_key", "TOKEN", "secret"])}{rng.choice(["=", " : ", "= "])}{make("abcXYZ019+/=", rng.randint(3, 12))}',
        lambda: "AKIA" + make("ABCDEF0123", rng.randint(10, 20)),
        lambda: make("0123456789abcdef", rng.randint(18, 40)),
        lambda: "secret=token:" + make("abc", 8),
    ]
    return [" ".join(x if rng.random() < 0.8 else rng.choice(kinds)() for x in words(rng, 40)) for _ in range(80)]


def test_patterns_equal_a_scan_with_positions(spark):
    docs = odd_documents(spark, _texts(random.Random(4)))
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = find_secrets(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert [(x.start, x.kind, x.end) for x in r.spans if KINDS[x.kind] != "random"] == _plain(text[r.doc_id])
    assert find_secrets(empty_documents(spark)).count() == 0


def test_random_strings_are_told_from_long_words(spark):
    rng = random.Random(11)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    make = lambda: "".join(rng.choices(letters, k=32))
    usual = "counter reader number_of_lines maximum_size internationalisation connection_settings partition".split()
    samples = spark.createDataFrame([(make(), True) for _ in range(300)] + [(w, False) for w in usual] * 20, "value string, random boolean")
    key = make()
    texts = [(1, f"see {key} here"), (2, "see internationalisation_settings here"), (None, key), (None, f" {key}"), (None, "none"), (None, key)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = [(r.doc_id, [(x.start, x.end) for x in r.spans]) for r in find_secrets(docs, samples=samples).collect()]
    assert sorted(got, key=str) == sorted([(1, [(4, 36)]), (2, []), (None, [(0, 32)]), (None, [(1, 33)]), (None, []), (None, [(0, 32)])], key=str)


def test_ordinary_long_strings_are_told_from_keys(spark):
    rng = random.Random(12)
    prose = """The index of the manual lists every package with its version, and readers find the source code, test data and
    settings in the usual folders.  A local user may share a document, change the default name or remove old files.  News articles
    about the winter market were read by many people in the town, while the quick brown fox jumps over the lazy dog on page 2024."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters + more, k=rng.randint(24, 60))) for more in ("", "-_", "+/") for _ in range(40)]
    usual = ["-" * 40, "=" * 40, "_" * 25, "-=" * 20, "/usr/share/doc/packages/readme", "the-quick-brown-fox-jumps-over", "https://news.example.org/2024/05/17/winter-market-opens-in-the-old-town?page=2",
             "maximum_number_of_open_connections", "src/main/resources/settings/default", "InternationalisationServiceFactory", "user=reader+name=example+page=12", "2024-05-17/2024-06-18/2024-07-19"]
    texts = [*(f"see {x} here" for x in keys + usual), *(" ".join(rng.sample(prose.split(), 60)) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(docs).collect() if r.spans}
    assert len(found & set(range(len(keys)))) >= 0.9 * len(keys)
    assert [texts[k] for k in sorted(found) if k >= len(keys)] == []


def test_matches_inside_others_are_not_reported_twice(spark):
    key = "Zk3vQ9xT7bLw2Rf8Yp5sHd6N"
    texts = [f"token={key} {key}", f"{key}-token={key}", f"{'ab12' * 6} x{'ab12' * 6}Q"]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for r, text in zip(rows, texts):
        base = [x for x in r.spans if KINDS[x.kind] != "random"]
        more = [x for x in r.spans if KINDS[x.kind] == "random"]
        assert base and not any(a.start < b.end and b.start < a.end for a in more for b in base)
    assert [(x.start, x.end) for x in rows[0].spans] == [(0, 30), (31, 55)]


def test_a_text_of_very_many_hashes(spark):
    rng = random.Random(1)
    text = "\n".join("".join(rng.choices("0123456789abcdef", k=32)) for _ in range(50_000))
    spans = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [(x.start, x.end) for x in spans] == [(33 * k, 33 * k + 32) for k in range(50_000)]
