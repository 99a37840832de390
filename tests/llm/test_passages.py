"""Removed passages against a direct search through all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import zstandard

from tidysignal.llm import passages


def cleaned(rows: list[tuple]) -> list[tuple]:
    order = [(float("inf") if k is None else k, (t or "").split()) for k, t, *_ in rows]
    first: dict[tuple, float] = {}
    for key, words in order:
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            first[window] = min(first.get(window, key), key)
    result = []
    for (original, *_), (key, words) in zip(rows, order):
        gone = {i + j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < key for j in range(13)}
        left = [w for i, w in enumerate(words) if i not in gone]
        result.append((str(original), len(words), len(gone), " ".join(left)))
    return sorted(result)


def found(docs, **settings) -> list[tuple]:
    rows = passages.remove_repeated_passages(docs, **settings).collect()
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in rows)


def test_against_direct_search(spark):
    rng = random.Random(13)
    shared = [" ".join(f"{rng.choice('abcdé')}{rng.randrange(50)}" for _ in range(rng.randrange(10, 60))) for _ in range(12)]
    rows = [(i, None, 1) for i in range(2)] + [(2, "", 1), (3, "same " * 12, 1), (4, "same " * 40, 1), (5, "same\n\t" * 14, 1)]
    for i in range(10, 260):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(f"w{rng.randrange(9)}" for _ in range(rng.randrange(20))) for _ in range(6)]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(parts), 1))
    rows += [(i, shared[0] + " tail", 1) for i in range(300, 900)]
    rows += [(901, rows[50][1], 1)] * 2 + [(None, rows[60][1], 1), (None, "only here " * 8, 1), (12, shared[3], 1)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(9)
    assert found(docs) == cleaned(rows)


def test_common_phrase_between_differing_words(spark):
    rng = random.Random(15)

    def words(n: int) -> str:
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    phrase = "as we all know from what was said about this before"
    passage = f"{words(9)} {phrase} {words(9)}"
    rows = [(i, f"{words(12)} {phrase} {words(12)}" if i % 20 else f"{words(5)} {passage} {words(5)}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs, most_runs=100) == cleaned(rows)
    bodies = docs.selectExpr("doc_id key", "text body")
    hot = passages.hot_minimisers(bodies, 13, 100)
    assert len(hot) > 0
    groups = Counter()
    for row in passages._packed_runs(bodies, 13, 4, hot).collect():
        groups.update(np.frombuffer(zstandard.ZstdDecompressor().decompress(row.numbers), np.int64).reshape(3, -1)[0].tolist())
    assert max(groups.values()) <= 100


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []
