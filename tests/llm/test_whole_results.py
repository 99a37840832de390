"""Results for whole tables, computed again in plain Python.

The documents and pages are made up for the test: nulls in every column, empty
and very long texts, copies, repeated lines, ties and extra columns whose names
clash with those of results.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tidysignal.llm import bpe, exact, html, mixing, passages, quality, repetition, sharding, simhash, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts() -> list[str | None]:
    rng = random.Random(21)
    words = [f"w{i}" for i in range(900)] + ["É", "#1", "A&B", "100%"]
    shared = " ".join(rng.choices(words, k=40))
    texts = []
    for _ in range(50):
        own = rng.choices(words, k=rng.choice([5, 40, 300]))
        texts.append(" ".join(own[:3]) + f"\n{shared if rng.random() < 0.3 else ''}\n" + "\t".join(own[3:]))
    texts += [t + " End" for t in texts[:10]] + texts[5:15] + [None, "", " \n", "one", "x" * 300_000, "la la la " * 30_000]
    return texts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> tuple[str, list[tuple]]:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(3 * i + 1, t, "en" if i % 9 else None, [None, "a", "a", "b", ""][i % 5], i, "clash") for i, t in enumerate(made_up_texts())]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string")
    frame.repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder, [(r[0], r[1] or "", r[3]) for r in rows]


def test_copies(spark, tables):
    folder, rows = tables
    same = defaultdict(list)
    for key, text, _ in rows:
        same[text].append(key)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact.duplicate_documents(spark, folder).collect()}
    assert found == {k: (max(same[t]), len(same[t]), k == max(same[t]), sha(t)) for k, t, _ in rows}


def test_fingerprints_and_groups(spark, tables):
    folder, rows = tables

    def fingerprint(text: str) -> int:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        counts = Counter(shingles)
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in counts], np.uint64)
        times = np.array(list(counts.values()), np.int64)
        return sum(1 << b for b in range(64) if 2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).astype(np.int64) @ times) > len(shingles)) if shingles else 0

    prints = {k: fingerprint(t) for k, t, _ in rows}
    group = {k: k for k in prints}
    for _ in rows:
        for a, x in prints.items():
            group[a] = min(group[b] for b, y in prints.items() if (x ^ y).bit_count() <= 3)
        if all(group[group[k]] == group[k] for k in group) and all(
            group[a] == group[b] for a, x in prints.items() for b, y in prints.items() if (x ^ y).bit_count() <= 3
        ):
            break
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_documents(spark, folder).collect()}
    assert found == {k: (f"{prints[k]:016x}", group[k]) for k in prints}


def test_tokens(spark, tables):
    folder, rows = tables
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: tuple(r)[1:] for r in bpe.token_digests(spark, folder).collect()}
    for key, text, _ in rows:
        ids = library.encode(text, add_special_tokens=False).ids
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[key] == (len(ids), digest, sha(library.decode(ids, skip_special_tokens=False)))


def test_passages_of_earlier_documents(spark, tables):
    folder, rows = tables
    first: dict[tuple, int] = {}
    for key, text, _ in rows:
        words = WORD.findall(text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), key)
    found = {r.doc_id: tuple(r)[1:] for r in passages.cleaned_documents(spark, folder).collect()}
    for key, text, _ in rows:
        words = WORD.findall(text)
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < key for j in range(i, i + 13)}
        assert found[key] == (len(words), len(gone), sha(" ".join(w for j, w in enumerate(words) if j not in gone)))


def test_base_measures_of_repetition(spark, tables):
    folder, rows = tables
    found = {r.doc_id: r for r in repetition.judge_repetition(spark, folder).collect()}
    for key, text, _ in rows:
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = len({j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)})
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected
        assert not (failed and r.kept)


def test_shards(spark, tables):
    folder, rows = tables
    found = sharding.sharded_documents(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {(k, len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t, _ in rows}
    for shard in range(16):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_mix(spark, tables):
    folder, rows = tables
    size = {k: len(WORD.findall(t)) for k, t, _ in rows}
    totals = Counter()
    for key, _, source in rows:
        totals[source] += size[key]
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}
    left, targets = 1.5 * sum(totals.values()), {}
    while True:
        waiting = [s for s in order if s not in targets]
        shares = {s: left * weights[s] / sum(weights[x] for x in waiting) for s in waiting}
        full = [s for s in waiting if shares[s] > 2 * totals[s]]
        if not full:
            targets |= shares
            break
        for s in full:
            targets[s] = 2.0 * totals[s]
            left -= targets[s]
    found = mixing.mixed_documents(spark, folder).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixed_documents(spark, folder).collect())) and len(found) == len(rows)
    source_of = {k: s for k, _, s in rows}
    for r in found:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], totals[source]) and r.target == pytest.approx(targets[source])
        assert r.taken <= 2 * r.size and (r.size == 0 or r.taken % r.size == 0)


def test_quality_of_every_document(spark, tables):
    folder, rows = tables
    assert {r.doc_id for r in quality.judge_quality(spark, folder).collect()} == {k for k, _, _ in rows}


def test_pages(spark, tmp_path):
    rng = random.Random(2)
    hosts = ["a.com", "WWW.Example.com", "example.com", "b.net", "x.b.net", "ccom", "c.org"]
    rows = [(i, f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/x', '/es/', '/fr/1', '/fra'])}{rng.choice(['', '?q=/en/', '#f'])}") for i in range(200)]
    rows += [(200, None), (201, ""), (202, "no scheme/x"), (203, "http://"), (204, "http://c.org/" + "x" * 50_000)]
    frame = spark.createDataFrame([(k, u, f"<article><p>Page {k} &amp; more</p></article>" if k % 7 else None) for k, u in rows], "page_id long, url string, html string")
    frame.write.parquet(f"{tmp_path}/pages.parquet")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    found = {r.page_id: r for r in urls.judge_urls(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for key, url in rows:
        rest = (url or "").partition("://")[2]
        host = re.split(r"[/?#]", rest)[0]
        path, host = re.split(r"[?#]", rest[len(host) :])[0], host.lower()
        fitting = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert (found[key].host, found[key].path, found[key].rule) == (host, path, rule)
        assert found[key].verdict == rules.get(rule, found[key].verdict) and found[key].verdict in ("allow", "block")
    texts = {r.page_id: (r.url, r.text, r.n_chars) for r in html.page_texts(spark, str(tmp_path)).collect()}
    assert texts == {k: (u, t, len(t)) for k, u in rows for t in [f"Page {k} & more" if k % 7 else ""]}


def test_pipeline_on_odd_rows_and_on_none(spark, tables, tmp_path):
    folder, rows = tables
    found = corpus_pipeline.run(spark, folder).collect()
    texts = {k: t for k, t, _ in rows}
    assert all((r.text or "") == texts[r.doc_id] and r.digest == "clash" for r in found)
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
