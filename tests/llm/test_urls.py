"""URL parts, rules and the language model's verdicts."""

from __future__ import annotations

import random

from tidysignal.llm import urls


def test_parts_and_rules(spark):
    expected = {
        "http://A.Example.COM/En/x?q": ("a.example.com", "/En/x", "com/", "allow"),
        "https://example.com/en/x#t": ("example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://blog.example.com/en/1": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/a://b/": ("x.net", "/es/a://b/", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, None),
        "http://a.com?x=/": ("a.com", "", None, None),
        "x.com/en": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    docs = spark.createDataFrame([(u, 5) for u in expected] * 2, "url string, score int")
    rows = urls.filter_urls(docs).collect()
    assert len(rows) == 2 * len(expected)
    for r in rows:
        host, path, rule, verdict = expected[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert urls.filter_urls(docs.limit(0)).count() == 0


def test_model_separates_unseen_urls(spark):
    rng = random.Random(14)

    def url(host: str, words: list[str]) -> str:
        return f"http://{host}/{'-'.join(rng.choice(words) for _ in range(4))}/{rng.randrange(999)}"

    good, bad = ["garden", "history", "science", "river", "music"], ["casino", "pills", "cheap", "xxx", "winner"]
    rows = [(url("good.org", good), None) for _ in range(400)] + [(url("bad.org", bad), None) for _ in range(400)]
    rows += [(url("other.io", good), "allow") for _ in range(200)] + [(url("other.io", bad), "block") for _ in range(200)]
    table = spark.createDataFrame(rows, "url string, expected string")
    judged = urls.filter_urls(table, rules={"good.org/": "allow", "bad.org/": "block"}).where("expected is not null")
    assert judged.where("verdict = expected").count() > 0.97 * judged.count()


def test_model_reads_queries_and_urls_without_scheme(spark):
    rng = random.Random(16)
    kinds = {"allow": ["garden", "history", "science", "river", "music"], "block": ["casino", "pills", "cheap", "xxx", "winner"]}
    rows = []
    for verdict, words in kinds.items():
        for start, n, expected in ((f"http://{verdict}.org/p?q=", 400, None), ("http://other.io/p?q=", 200, verdict), ("other.io/p#", 200, verdict)):
            rows += [(start + "-".join(rng.choice(words) for _ in range(4)), expected) for _ in range(n)]
    table = spark.createDataFrame(rows, "url string, expected string")
    judged = urls.filter_urls(table, rules={"allow.org/": "allow", "block.org/": "block"}).where("expected is not null")
    assert judged.where("verdict = expected").count() > 0.97 * judged.count()
