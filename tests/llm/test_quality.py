import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashlens.llm import quality
from crashlens.llm.quality import ORDER, count_ngrams, probabilities, quality_verdicts, text_statistics
from tests.llm.helpers import empty_documents, odd_documents, words


def _plain(text: str | None) -> tuple:
    own = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
    own = [w for w in own if w]
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
    repeated = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(8)}
    return len(own), sum(map(len, own)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        own = words(rng, rng.randint(1, 60))
        texts.append(rng.choice([" ", "\n", " # "]).join([*own, *own[: rng.randint(0, 20)]]))
    docs = odd_documents(spark, texts)
    rows = quality_verdicts(docs).collect()
    text = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain(text[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_verdicts(empty_documents(spark)).count() == 0


def test_perplexity_rejects_gibberish_and_keeps_prose(spark):
    rng = random.Random(6)
    usual = [" ".join(rng.choices("the storm moved over old hills and slow rivers before night fell".split(), k=150)) for _ in range(80)]
    noise = [" ".join("".join(rng.choices("qxzjkvwpy", k=6)) for _ in range(150)) for _ in range(3)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(usual + noise)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_verdicts(docs, most_repeated_percent=100).where("kept").collect()}
    assert not kept & {80, 81, 82}
    assert len(kept) >= 78


def test_littered_prose_is_rejected(spark):
    rng = random.Random(9)
    usual = [" ".join(rng.choices("the storm moved over old hills and slow rivers before night fell".split(), k=150)) for _ in range(80)]
    littered = usual[0].replace(" ", "#$% ", 1)  # corrupted text, made up for this test
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*usual, littered])], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_verdicts(docs, most_repeated_percent=100, least_width=0).where("kept").collect()}
    assert kept == set(range(80))


def test_copies_of_one_text_do_not_narrow_the_band(spark):
    rng = random.Random(7)
    usual = [" ".join(rng.choices("the storm moved over old hills and slow rivers before night fell".split(), k=150)) for _ in range(40)]
    copied = " ".join(rng.choices("a quiet market town sold fresh bread near its small harbour".split(), k=150))
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(usual + [copied] * 60)], "doc_id long, text string, lang string")
    rows = quality_verdicts(docs, most_repeated_percent=100).collect()
    assert len(rows) == 100
    assert sum(r.kept for r in rows if r.doc_id < 40) >= 38
    once = docs.where("doc_id <= 40")
    assert sorted(count_ngrams(docs).collect()) == sorted(count_ngrams(once).collect())


def _documents(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, rng.randint(0, 40))) for _ in range(30)]
    return spark.createDataFrame([(k, t or None, rng.choice(["en", "de", None])) for k, t in enumerate(texts)], "doc_id long, text string, lang string")


def test_counts_equal_brute_force(spark):
    docs = _documents(spark)
    plain = Counter()
    for r in docs.collect():
        data = b" " * (ORDER - 1) + (r.text or "").encode()
        plain.update((r.lang, data[k : k + ORDER]) for k in range(len(data) - ORDER + 1))
    got = [(r.code & (1 << 8 * ORDER) - 1, r.n) for r in count_ngrams(docs).collect()]
    assert sorted(got) == sorted((int.from_bytes(gram, "big"), n) for (_, gram), n in plain.items())


def test_probabilities_without_one_occurrence(spark, monkeypatch):
    monkeypatch.setattr(quality, "_discounts", lambda levels: [[0.0, 0.5, 0.8, 1.1]] * len(levels))
    counts = count_ngrams(_documents(spark)).cache()
    found = {r.code: r for r in probabilities(counts).collect()}
    after = defaultdict(float)
    for code, r in found.items():
        after[code >> 8] += r.p
    assert 0 < min(r.p_other for r in found.values()) and max(after.values()) <= 1 + 1e-9
    chosen = counts.agg(*(F.min(F.when(F.col("n") == times, F.col("code"))) for times in (2, 3)), F.max_by("code", "n")).first()
    for code in chosen:
        fewer = counts.withColumn("n", F.col("n") - (F.col("code") == code).cast("int"))
        assert probabilities(fewer).where(F.col("code") == code).first().p == pytest.approx(found[code].p_other)


def test_model_in_blocks_gives_equal_perplexity(spark):
    docs = _documents(spark)
    whole, blocks = ({r.doc_id: r.stats for r in text_statistics(docs, **more).collect()} for more in ({}, {"block": 900}))
    for k, stats in whole.items():
        assert stats[:-1] == blocks[k][:-1]
        assert stats.log_perplexity == pytest.approx(blocks[k].log_perplexity)
