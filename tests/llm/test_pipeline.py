"""The corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, scratch):
    rng = random.Random(15)
    texts = [". ".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) for _ in range(20)) for _ in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts + texts[:10] + [t + " more" for t in texts[10:20]])]
    rows += [(900 + i, "BUY NOW!! " * 50, "en", "s0", 500) for i in range(5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch).collect()
    assert {r.text.removesuffix(" more") for r in result} <= set(texts)
    assert len({r.text for r in result}) == len({r.doc_id for r in result}) > 20
    assert all(len(r.tokens) % 4 == 0 and r.tokens for r in result)
