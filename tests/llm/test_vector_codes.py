"""Vector codes against the same computation in memory, on vectors made up for the test."""

from __future__ import annotations

import hashlib
from collections import Counter
from math import floor, isfinite

import numpy as np
from tidysignal.llm import vector_codes


def expected(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, str]:
    """Code and error by key, and the digest of the codebooks, with plain loops."""
    kept = sorted((k, [floor(256 * x) for x in v]) for k, v, _ in rows if v and all(x is not None and isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {k: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for k, v in kept}
    books = [[cut[k][p] for k, _ in kept[:entries]] for p in range(parts)]

    def assign(own):
        apart = [[sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book] for part, book in zip(own, books)]
        return [a.index(min(a)) for a in apart], sum(map(min, apart))

    for _ in range(rounds):
        codes = {k: assign(own)[0] for k, own in cut.items()}
        for p, book in enumerate(books):
            for e in range(len(book)):
                members = [cut[k][p] for k in cut if codes[k][p] == e]
                if members:
                    book[e] = tuple(sum(x) // len(members) for x in zip(*members))
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {k: assign(own) for k, own in cut.items()}, hashlib.sha256(numbers.encode()).hexdigest()


def made_up_vectors(n: int, size: int) -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.2, size).astype(np.float32).tolist(), int(i % 7) or None) for i in range(n)]
    rows += [(n + i, rows[0][1], 1) for i in range(n // 2)]  # a hot vector
    odd = [None, [], [None] * size, [float("nan")] + [0.0] * (size - 1), [0.0] * (size - 1) + [float("-inf")]]
    return rows + [(-i - 1, v, 1) for i, v in enumerate(odd)] + [(5000, [300.0, -300.0] * (size // 2), 2)]


def test_codes_of_embeddings(spark, scratch):
    rows = made_up_vectors(500, 64)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    codes, digest = expected(rows, 16, 64, 2)
    found = vector_codes.coded_embeddings(spark, scratch).collect()
    labels = {k: label for k, _, label in rows}
    by_label = Counter()
    for k, (_, error) in codes.items():
        by_label[labels[k]] += error
    assert len(found) == len(codes)
    for r in found:
        code, error = codes[r.vec_id]
        assert (r.code, r.error, r.label_error) == ("".join(f"{c:02x}" for c in code), error, by_label[labels[r.vec_id]])
        assert r.codebooks_sha256 == digest


def test_few_repeated_and_no_vectors(spark):
    rows = made_up_vectors(20, 6)
    table = spark.createDataFrame([(k, v, "x") for k, v, _ in rows], "id long, v array<double>, code string")
    for rounds in (0, 1, 4):
        books = vector_codes.learn_codebooks(table, "v", "id", parts=3, entries=40, rounds=rounds)
        codes, digest = expected(rows, 3, 40, rounds)
        assert vector_codes.codebooks_digest(books) == digest
        found = vector_codes.encode_vectors(table, books, "v", keep=("id",)).collect()
        assert {r.id: (r.code, r.error) for r in found} == codes
    twice = table.union(table)
    books = vector_codes.learn_codebooks(twice, "v", "id", parts=3, entries=4)
    assert vector_codes.encode_vectors(twice, books, "v", keep=("id",)).count() == 2 * len(codes)
    none = table.limit(0)
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none, "v", "id"), "v", keep=("id",)).count() == 0
