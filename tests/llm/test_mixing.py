"""Mixing targets against step-by-step resharing, and the copies taken."""

from __future__ import annotations

import random

import pytest

from tidysignal.llm import mixing


def reshared(sizes: list[int], weights: list[int]) -> list[float]:
    total, full = 1.5 * sum(sizes), set()
    while True:
        rest = total - sum(2 * sizes[i] for i in full)
        free = sum(w for i, w in enumerate(weights) if i not in full)
        target = [2 * s if i in full else rest * w / free for i, (s, w) in enumerate(zip(sizes, weights))]
        above = {i for i, t in enumerate(target) if t > 2 * sizes[i]} - full
        if not above:
            return target
        full |= above


def test_targets(spark):
    rng = random.Random(10)
    for n in (1, 2, 5, 23):
        sizes = [rng.choice([0, 1, 10, 500, 90_000]) + 1 for _ in range(n)]
        rows = [(f"s{i:02}" if i < n - 1 else None, s) for i, s in enumerate(sizes)]
        table = mixing.source_targets(mixing.cyclic_weights(spark.createDataFrame(rows, "source string, source_size long")))
        found = {r.source: r.target for r in table.collect()}
        expected = reshared(sizes, [(5, 2, 1)[i % 3] for i in range(n)])
        assert [found[s] for s, _ in rows] == pytest.approx(expected)


def test_copies_and_mix(spark):
    rng = random.Random(11)
    rows = [(i, " ".join("w" * rng.randrange(1, 40)), rng.choice(["a", "a", "a", "b", "ß", None]), 5) for i in range(4000)]
    rows += [(None, None, "b", 5), (1, "", "empty", 5), (2, None, "empty", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    sized = docs.withColumn("size", mixing.word_count())
    taken = mixing.with_copies(sized).collect()
    assert len(taken) == len(rows) and all(0 <= r.copies <= 2 for r in taken)
    for source in {r.source for r in taken} - {"empty"}:
        own = [r for r in taken if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.1)
    mix = mixing.mix_sources(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r.copies for r in taken)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
