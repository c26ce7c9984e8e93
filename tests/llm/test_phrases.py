import random

from pyspark.sql import functions as F

from crashlens.llm.phrases import Parse, fingerprints, likeness, with_fingerprints
from tests.llm.helpers import empty_documents, odd_documents, words


def _phrases(text: bytes) -> set[bytes]:
    """The parse with the phrases themselves in a set."""
    seen, now = set(), b""
    for k in range(len(text)):
        now += text[k : k + 1]
        if now not in seen:
            seen.add(now)
            now = b""
    return seen


def test_phrases_equal_a_parse_with_sets():
    rng = random.Random(2)
    for n in (1, 2, 50, 3000):
        text = " ".join(rng.choices(words(rng, 30), k=n)).encode()
        bounds = Parse().read(text).bounds().tolist()
        assert {text[a:b] for a, b in zip(bounds, bounds[1:])} == _phrases(text)
        assert bounds[-1] == len(text)
    assert Parse(3).read(b"aaaaaa").bounds().tolist() == [0, 1, 3, 4, 6]  # a, aa, and again


def test_texts_parsed_together_equal_texts_parsed_alone():
    rng = random.Random(3)
    for _ in range(40):
        text = " ".join(words(rng, 80)).encode()
        texts = [text, *(text[: rng.randint(0, len(text))] + " ".join(words(rng, rng.randint(0, 20))).encode() for _ in range(3)), b"", text]
        rng.shuffle(texts)
        assert fingerprints(texts) == [fingerprints([x])[0] for x in texts]
    cut = Parse(64).read(text[:100]).copy().read(text[100:])
    assert cut.bounds().tolist() == Parse(64).read(text).bounds().tolist()


def test_likeness_estimates_the_share_of_common_phrases(spark):
    rng = random.Random(6)
    rows = []
    for k in range(60):
        a = " ".join(words(rng, rng.choice([3, 60, 600]))).encode()
        b = a[: len(a) * rng.randint(0, 10) // 10] + " ".join(words(rng, 40)).encode()
        own, other = _phrases(a), _phrases(b)
        rows.append((*fingerprints([a, b]), len(own & other) / len(own | other)))
    got = spark.createDataFrame(rows, "a string, b string, exact double").select("exact", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert all(abs(r.near - r.exact) < 0.2 for r in got)
    assert sum(abs(r.near - r.exact) for r in got) / len(got) < 0.05


def test_odd_rows(spark):
    docs = odd_documents(spark, ["same", "same", "é"]).withColumn("other", F.lit("same"))
    out = with_fingerprints(docs, {"text": "found", "other": "second"})
    assert out.columns == ["doc_id", "text", "lang", "row", "other", "found", "second"]
    for r in out.collect():
        assert [r.found, r.second] == fingerprints([(r.text or "").encode(), b"same"])
    assert with_fingerprints(empty_documents(spark), {"text": "found"}).count() == 0
    pairs = spark.createDataFrame([("", ""), ("", "00000001"), ("00000001", "00000001")], "a string, b string")
    assert [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 1.0]
