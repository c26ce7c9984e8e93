import random

from crashlens.llm.url_labels import labelled_addresses
from crashlens.llm.urls import judge_urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]


def _judge(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in judge_urls(pages, RULES, **options).collect()}


def test_parts_and_longest_rule(spark):
    urls = ["https://WWW.Example.ORG/es/1?x=/#y", "http://example.org", "http://a.com/de/", "http://acom/de/", "no scheme/de/", None, "x://Éa.org/?q", "http://org/es/", ""]
    got = _judge(spark, urls)
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(len(urls))] == [
        ("www.example.org", "/es/1", "example.org/es/"), ("example.org", "", None), ("a.com", "/de/", "com/de/"), ("acom", "/de/", None),
        ("", "", None), ("", "", None), ("Éa.org", "/", "org/"), ("org", "/es/", "org/"), ("", "", None),
    ]
    assert got[0].verdict == "block" and got[6].verdict == "allow"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_held_out_addresses(spark):
    rng = random.Random(1)
    address = lambda bad: f"{rng.choice(['win', 'free', 'my'])}-{rng.choice(['casino', 'bets'] if bad else ['garden', 'school'])}{rng.randint(1, 999)}.net/{rng.randint(1, 99)}"
    labelled = spark.createDataFrame([(address(k % 2), k % 2) for k in range(400)], "address string, blocked int")
    got = _judge(spark, [f"http://{address(k % 2)}" for k in range(200)], labelled=labelled)
    assert sum((got[k].verdict == "block") == bool(k % 2) for k in range(200)) >= 190


def test_default_labels_tell_names_and_not_languages(spark):
    held_out = labelled_addresses()[::5]
    rest = [x for k, x in enumerate(labelled_addresses()) if k % 5]
    got = _judge(spark, [f"https://{a.replace('.org', '.name').replace('.com', '.name')}" for a, _ in held_out], labelled=spark.createDataFrame(rest, "address string, blocked int"))
    blocked = [got[k].verdict == "block" for k in range(len(held_out))]
    assert sum(x and bool(y) for x, (_, y) in zip(blocked, held_out)) > 0.7 * sum(y for _, y in held_out)
    assert sum(x and not y for x, (_, y) in zip(blocked, held_out)) < 0.01 * len(held_out)
    urls = [f"http://{host}.example.name/{language}/{n}" for host in ("lucky-casino", "town-library", "unheardof") for language in ("en", "de", "es", "fr") for n in (1, 250)]
    assert [got.verdict for _, got in sorted(_judge(spark, urls).items())] == ["block"] * 8 + ["allow"] * 16
