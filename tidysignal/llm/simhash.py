"""SimHash near-duplicates, found with a hierarchical index of fingerprints in Gray order.

Fingerprints that differ in few bits agree on a block of bits.  The upper nodes
of the index are such shared patterns (a mask and the bits under it); Spark
deals the fingerprints out by node.  Inside a node they are sorted by Gray rank,
so that neighbours share bits, and grouped into a tree whose nodes again hold
the bits their members share.  Two groups whose shared bits already differ too
often are passed over whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.llm.components import connected_components
from tidysignal.llm.tables import add_from_text, documents, stored
from tidysignal.operators.joins import split_by_match

BITS = 64
FANOUT = 8
SEARCH_ROWS = 16_384  # fingerprints a task searches together, on average
NODE_ROWS = 65_536  # a node with more is divided by further shared bits
PAIRS_AT_ONCE = 1 << 15
SHINGLES_AT_ONCE = 1 << 18


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(hashes: np.ndarray) -> np.uint64:
    """Each bit that is set in more than half of the 64-bit ``hashes``."""
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = np.unpackbits(hashes[at : at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += part.sum(axis=0, dtype=np.int32)
    return np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0]


def text_hashes(text: str, shingle: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``shingle`` words, A-Z in lower case; of all words if there are fewer."""
    words = text.encode().lower().split()
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words] if words else []
    hashed = map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, runs))
    return np.fromiter(hashed, np.uint64)


def fingerprints(docs: DataFrame, text: str = "text", keep: list[str] | None = None, shingle: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of its word shingles as a signed long; 0 for null or no words."""

    def compute(texts: list[str]) -> list[pa.Array]:
        values = np.array([fingerprint(text_hashes(t, shingle)) for t in texts], np.uint64)
        return [pa.array(values.view(np.int64))]

    return add_from_text(docs, text, "fingerprint long", compute, keep)


def narrower_masks(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` equal runs of its free bits added, for each run."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in run) for run in np.array_split(free, parts)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _tree(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of the tree over sorted codes, leaves first: the bits all members of a node share, and which these are."""
    every, some = codes, codes
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(every) > FANOUT:
        starts = np.arange(0, len(every), FANOUT)
        every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
        levels.append((every, ~(every ^ some)))
    return levels


def close_pairs(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Portions of the pairs (i, j), i < j, of ``codes`` in Gray order that differ in at most ``distance`` bits."""
    levels = _tree(codes)
    a, b = np.triu_indices(len(levels[-1][0]))
    waiting = [(len(levels) - 1, a, b)]
    step_a, step_b = (s.ravel() for s in np.indices((FANOUT, FANOUT)))
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting += [(level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        shared, known = levels[level]
        near = np.bitwise_count((shared[a] ^ shared[b]) & known[a] & known[b]) <= distance
        a, b = a[near], b[near]
        if not level:
            yield a[a < b], b[a < b]
        elif len(a):
            a, b = (a[:, None] * FANOUT + step_a).ravel(), (b[:, None] * FANOUT + step_b).ravel()
            valid = (a <= b) & (b < len(levels[level - 1][0]))
            waiting.append((level - 1, a[valid], b[valid]))


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each the smallest index of its set) after the sets of a[i] and b[i] became one for each i."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        labels = labels.copy()
        np.minimum.at(labels, high[apart], low[apart])
        while not np.array_equal(further := labels[labels], labels):
            labels = further


def node_links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct codes that join the same sets as all close pairs would, one per code at most."""
    codes = codes[np.argsort(gray_rank(codes))]
    labels = np.arange(len(codes))
    for a, b in close_pairs(codes, distance):
        labels = joined(labels, a, b)
    tied = np.flatnonzero(labels != np.arange(len(codes)))
    return codes[tied], codes[labels[tied]]


def linked_fingerprints(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    Cutting the free bits into distance + 1 runs leaves one run on which a close
    pair agrees, so some node of the next level holds both.  Nodes with more than
    NODE_ROWS fingerprints go on to a further level, where more bits are shared;
    no task gets an unbounded node, and no pair is left out.
    """
    parts = distance + 1
    rows = distinct.count()
    searched = None
    masks = {0: narrower_masks(0, parts)}
    level = distinct.select("fingerprint", F.array(*[F.lit(_signed(m)) for m in masks[0]]).alias("masks"))
    while True:
        nodes = level.select("fingerprint", F.explode("masks").alias("mask"))
        nodes = nodes.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
        large = None
        if rows > NODE_ROWS:
            large = stored(nodes.groupBy("mask", "pattern").count().where(F.col("count") > NODE_ROWS).drop("count"), "large-nodes")
            large = None if large.isEmpty() else large
        small = nodes if large is None else nodes.join(large, ["mask", "pattern"], "left_anti")
        found = _search(small, distance, max(1, rows // SEARCH_ROWS))
        searched = found if searched is None else searched.union(found)
        if large is None:
            return searched
        masks = {m: narrower_masks(m, parts) for below in masks.values() for m in below}
        further = F.create_map(*[x for m, below in masks.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(b)) for b in below]))])
        level = nodes.join(large, ["mask", "pattern"], "left_semi").select("fingerprint", further[F.col("mask")].alias("masks"))


def _search(nodes: DataFrame, distance: int, tasks: int) -> DataFrame:
    """Links inside the nodes; the nodes of a mask are dealt to ``tasks`` groups, each searched as one tree."""

    def search(table: pa.Table) -> pa.Table:
        codes = np.unique(table.column("fingerprint").to_numpy()).view(np.uint64)
        a, b = node_links(codes, distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = nodes.select("fingerprint", "mask", F.pmod(F.xxhash64("pattern"), F.lit(tasks)).alias("task"))
    return dealt.groupBy("mask", "task").applyInArrow(search, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """One row per row of ``docs``: its key, fingerprint and ``component_id``.

    Texts whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest key that links lead to.  A null text counts as
    one without words, whose fingerprint is 0.  Rows without a key are linked
    like others but name no component; one made of them alone has a null id.
    """
    printed = stored(fingerprints(docs, text, [key], shingle), "fingerprints")
    firsts = printed.groupBy("fingerprint").agg(F.min(key).alias("first"))
    members = connected_components(linked_fingerprints(firsts.select("fingerprint"), distance))
    labelled = firsts.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labelled = stored(labelled.withColumn("component", F.coalesce("component", "fingerprint")), "labelled")
    lowest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return printed.join(labelled.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest key stays.

    A key stands for one document, so rows that repeat it stay or go together;
    rows without a key stay.
    """
    groups = near_duplicate_groups(docs, text, key, shingle, distance)
    gone = stored(groups.where(F.col(key) != F.col("component_id")).select(key).distinct(), "near-duplicates")
    perhaps, untouched = split_by_match(docs, gone, key)
    return untouched.unionByName(perhaps.join(gone, key, "left_anti").select(docs.columns))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
