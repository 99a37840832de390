"""SimHash fingerprints and groups against direct computation over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tidysignal.llm import simhash
from tidysignal.llm.components import connected_components


def groups_of(links: list[tuple[int, int]]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def scattered_codes(rng: random.Random, n: int) -> list[int]:
    """Random codes, and chains of codes that each change up to four bits of an earlier one."""
    codes = [rng.getrandbits(64) for _ in range(n // 3 + 1)]
    while len(codes) < n:
        code = rng.choice(codes)
        for _ in range(rng.randrange(5)):
            code ^= 1 << rng.randrange(64)
        codes.append(code)
    return sorted(set(codes))


def close(codes: list[int]) -> list[tuple[int, int]]:
    return [(a, b) for i, a in enumerate(codes) for b in codes[:i] if (a ^ b).bit_count() <= 3]


def test_node_search_finds_every_close_pair():
    rng = random.Random(5)
    for n in (1, 2, 9, 70, 600):
        codes = np.array(scattered_codes(rng, n), np.uint64)
        codes = codes[np.argsort(simhash.gray_rank(codes))]
        found = {tuple(sorted((int(codes[i]), int(codes[j])))) for a, b in simhash.close_pairs(codes, 3) for i, j in zip(a, b)}
        assert found == {tuple(sorted(p)) for p in close(codes.tolist())}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    expected = groups_of([link for link in links if link[0] != link[1]])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_links_with_divided_nodes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_ROWS", 20)
    monkeypatch.setattr(simhash, "SEARCH_ROWS", 50)
    rng = random.Random(6)
    # Many codes share their upper half, so several levels of nodes are needed.
    codes = {c & 0xFFFFFFFF | (c >> 63) << 60 for c in scattered_codes(rng, 500)} | set(scattered_codes(rng, 200))
    codes = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = simhash.linked_fingerprints(spark.createDataFrame([(c,) for c in codes], "fingerprint long")).collect()
    unsigned = sorted(c % (1 << 64) for c in codes)
    assert groups_of([(a % (1 << 64), b % (1 << 64)) for a, b in links]) == groups_of(close(unsigned))


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_documents(spark):
    rng = random.Random(7)
    texts = [None, "", "one", "One\ttwo", "Éa b c", "éa b c"]
    for _ in range(12):
        words = [f"w{rng.randrange(1000)}" for _ in range(400)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = "other"
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    near = [(i, j) for i in range(len(texts)) for j in range(i + 1) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = groups_of(near)
    assert {i: r.component_id for i, r in rows.items()} == expected
    stay = simhash.drop_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert {r.doc_id for r in stay.collect()} == set(expected.values())


def test_no_rows_and_rows_without_key(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicate_groups(docs).collect()} == {3}
    assert sorted(str(r.doc_id) for r in simhash.drop_near_duplicates(docs).collect()) == ["3", "3", "None", "None"]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
