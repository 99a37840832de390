"""Repeated lines against a plain count, on lines made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tidysignal.llm import lines


def expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, lines, dropped, text left) by counting every line's documents in memory."""
    keyed = [(-1 if key is None else key, [(own, own.strip(" \t\r\v\f\n").encode().lower().decode()) for own in (text or "").split("\n")]) for key, text in rows]
    holders = defaultdict(list)
    for key, own in keyed:
        for line in {k for _, k in own if len(k) >= 20}:
            holders[line].append(key)
    out = []
    for key, own in keyed:
        left = [line for line, k in own if len(holders[k]) < 3 or max(holders[k]) == key]
        out.append((None if key < 0 else key, len(own), len(own) - len(left), "\n".join(left)))
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    shared = [f"This line, number {i}, is on several pages" for i in range(40)] + ["É" * 20, "é" * 19, "Zwanzig Zeichen, kaum"]
    hot = "All rights reserved by nobody in particular."
    rows = []
    for key in range(400):
        own = [f"Only document {key} says {rng.random()}" for _ in range(3)] + rng.choices(shared, k=2) + ["", "short"]
        own += [rng.choice([hot, hot.upper(), f"\t{hot} \r"])] if key % 3 == 0 else []
        rng.shuffle(own)
        rows.append((key, "\n".join(own)))
    twice = "\n".join(["The same long line twice in one text"] * 2)
    return rows + [(500, twice), (501, None), (502, ""), (503, "\n"), (504, ("x" * 200_000 + "\n") * 2 + hot), (None, hot), (399, hot), (505, f"{hot}\n" * 2)]


def test_lines_of_many_documents(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, "extra", 1) for k, t in rows], "doc_id long, text string, key string, body int").repartition(5)
    found = [tuple(r) for r in lines.drop_repeated_lines(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_digests_of_the_documents_table(spark, scratch):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = lines.documents_without_repeated_lines(spark, scratch)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    digests = {(k, n, d, hashlib.sha256(t.encode()).hexdigest()) for k, n, d, t in expected(rows)}
    assert {tuple(r) for r in found.collect()} == digests
