"""The filter audit against running every order of filters in memory, on documents made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from tidysignal.llm import filter_audit

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def made_up_documents() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(11)
    rows = []
    for key in range(300):
        n = rng.choice([0, 50, 199, 200, 260])
        words = [f"w{rng.randrange(rng.choice([30, 4000]))}" for _ in range(n)]
        text = " ".join(words) + rng.choice(["", "", " #", " 5%"]) + rng.choice(["", "", "ABC" * 20])
        rows.append((key, rng.choice([text, text, "the hot text " * 90]), rng.choice(["web", "web", "books", None, ""])))
    rows += [(400, None, "web"), (401, "", "rare"), (402, "é" * 100_000, "rare")]
    labels = [(key, rng.randrange(2), rng.choice([0, 0, 1, None])) for key in range(0, 300, 2)]
    return rows, labels


def expected(rows: list[tuple], labels: list[tuple]) -> dict:
    good, toxic = {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1}
    first = {}
    for key, text, _ in sorted(rows):
        first.setdefault(text or "", key)
    fails, parts = {}, {}
    for key, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < key}
        fails[key] = {name for name, failed in checks.items() if failed}
        parts.setdefault(part or "", []).append(key)
    out, shapley = {}, Counter()
    for part, keys in parts.items():
        for order in permutations("ABCDE"):
            left = set(keys)
            for step, name in enumerate(order, 1):
                gone = {k for k in left if name in fails[k]}
                redundant = sum(name in fails[k] for k in keys) - len(gone)
                left -= gone
                shapley[part, name] += len(gone)
                only = sum(fails[k] == {name} for k in keys)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, only, len(gone & good), len(gone & toxic)]
    return {(part, order, step): (*counts, shapley[part, order[step - 1]]) for (part, order, step), counts in out.items()}


def test_all_orders(spark, scratch):
    rows, labels = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = filter_audit.audit_document_filters(spark, scratch).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in found} == expected(rows, labels)
    assert len(found) == 4 * 120 * 5


def test_rows_without_keys_and_empty_tables(spark, scratch):
    rows = [(None, "same", None), (None, "same", None), (3, "same", "a"), (3, "same", "a"), (4, "same", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(3, 1, 0), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    last = {r.part: r for r in filter_audit.audit_document_filters(spark, scratch).where("filter_order = 'EABCD' and step = 1").collect()}
    assert (last["a"].removed, last["a"].kept, last[""].removed, last[""].kept) == (1, 2, 0, 2)
    first = filter_audit.audit_document_filters(spark, scratch).where("filter_order = 'ABCDE' and step = 1 and part = 'a'").first()
    assert (first.removed, first.good_lost, first.toxic_lost) == (3, 2, 2)
    spark.createDataFrame([], "doc_id long, text string, source string").write.mode("overwrite").parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/none/labels.parquet")
    assert filter_audit.audit_document_filters(spark, f"{scratch}/none").count() == 0
