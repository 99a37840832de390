"""Removal of lines that many documents repeat, such as menus, notices and licences.

Two Bloom filters are built over all lines: one of hashes seen once, one of
hashes seen again.  Only lines that the second filter holds are suspects.  They
alone are shuffled, whole, which confirms the repeated ones exactly and finds
the document that keeps each.  All others stay where they were read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.llm.tables import documents, stored
from tidysignal.operators.joins import split_by_match

LEAST_DOCUMENTS = 3
LEAST_CHARS = 20
# Each filter takes 32 MB whatever the input; a full one only makes more lines suspects.
FILTER_BITS = 1 << 28
SLICE_BITS = 1 << 20
NO_KEY = -(1 << 63)  # stands for a null key: smaller than all others


def line_keys(text: str) -> list[bytes]:
    """Each line without white space at its ends and with A-Z lower-cased, in UTF-8."""
    return [line.strip() for line in text.encode().lower().split(b"\n")]


def _counted_keys(text: str, least_chars: int) -> set[bytes]:
    """The different keys of a text that are long enough to count."""
    keys = {k for k in line_keys(text) if len(k) >= least_chars}
    return {k for k in keys if k.isascii() or len(k.decode()) >= least_chars}


def _filter_places(hashes: np.ndarray) -> np.ndarray:
    """The two bits of each 64-bit hash in a filter."""
    return np.concatenate([hashes % np.uint64(FILTER_BITS), (hashes >> np.uint64(32)) % np.uint64(FILTER_BITS)])


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))


def _seen_again(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One slice of the second filter, from the places that all blocks of documents set in it."""
    once, again = np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
    number = None
    for batch in slices:
        number = batch.column("slice")[0]
        for places in batch.column("places"):
            own, counts = np.unique(np.frombuffer(places.as_py(), np.uint32), return_counts=True)
            again[own[once[own] | (counts > 1)]] = True
            once[own] = True
    yield pa.record_batch([pa.array([number.as_py()], pa.int32()), pa.array([np.packbits(again).tobytes()])], names=["slice", "bits"])


def repeated_line_filter(docs: DataFrame, least_chars: int) -> np.ndarray:
    """The second filter as bytes: holds every line key that two documents of ``docs`` (key, body) share."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [k for text in batch.column(0) for k in _counted_keys(text.as_py(), least_chars)]
            places = np.sort(_filter_places(_hashes(keys)))
            slices, starts = np.unique(places // np.uint64(SLICE_BITS), return_index=True)
            within = np.split((places % np.uint64(SLICE_BITS)).astype(np.uint32), starts[1:])
            packed = [w.tobytes() for w in within[: len(slices)]]
            yield pa.record_batch([pa.array(slices.astype(np.int32)), pa.array(packed, pa.binary())], names=["slice", "places"])

    placed = docs.select("body").mapInArrow(place, "slice int, places binary")
    seen = np.zeros((FILTER_BITS // SLICE_BITS, SLICE_BITS // 8), np.uint8)
    for row in placed.groupBy("slice").applyInArrow(_seen_again, "slice int, bits binary").collect():
        seen[row.slice] = np.frombuffer(row.bits, np.uint8)
    return seen.ravel()


def _suspects(docs: DataFrame, seen: np.ndarray, least_chars: int) -> DataFrame:
    """(digest, line, keys): per block of documents each suspected line with the keys of those that hold it."""
    shipped = docs.sparkSession.sparkContext.broadcast(seen)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [(key, line) for key, text in zip(*batch.columns) for line in _counted_keys(text.as_py(), least_chars)]
            places = _filter_places(_hashes([line for _, line in held]))
            both = (shipped.value[places >> np.uint64(3)] >> (7 - places % np.uint64(8)).astype(np.uint8) & 1).reshape(2, -1).all(axis=0)
            holders: dict[bytes, list[int]] = {}
            for i in np.flatnonzero(both).tolist():
                holders.setdefault(held[i][1], []).append(held[i][0].as_py())
            columns = [pa.array(map(xxhash.xxh128_digest, holders), pa.binary()), pa.array(holders, pa.binary())]
            yield pa.record_batch([*columns, pa.array(holders.values(), pa.list_(pa.int64()))], names=["digest", "line", "keys"])

    return docs.select("key", "body").mapInArrow(find, "digest binary, line binary, keys array<long>")


def _without_lines(docs: DataFrame) -> DataFrame:
    """(key, n_lines, n_dropped, kept_text) of ``docs`` (key, body, gone), whose lines with a digest in ``gone`` go."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, texts = [], [], []
            for body, gone in zip(batch.column(1), batch.column(2)):
                lines, gone = body.as_py().split("\n"), set(gone.as_py() or ())
                keys = line_keys(body.as_py()) if gone else lines
                left = [line for line, k in zip(lines, keys) if not gone or xxhash.xxh128_digest(k) not in gone]
                counts.append(len(lines))
                dropped.append(len(lines) - len(left))
                texts.append("\n".join(left))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=["key", "n_lines", "n_dropped", "kept_text"])

    return docs.select("key", "body", "gone").mapInArrow(cut, "key long, n_lines long, n_dropped long, kept_text string")


def drop_repeated_lines(
    docs: DataFrame, text: str = "text", key: str = "doc_id", least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS
) -> DataFrame:
    """One row per row of ``docs``: key, n_lines, n_dropped and kept_text, the lines left, joined by line ends.

    Lines are equal when they differ only in the case of A-Z and in white space
    at their ends.  One of at least ``least_chars`` characters that at least
    ``least_documents`` (two or more) rows hold goes from all of them but the
    one with the largest key.  ``key`` is a whole number and a null one is the
    smallest; rows that share the largest key all keep the line.  A null or
    empty text is one empty line.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    suspects = stored(_suspects(rows, repeated_line_filter(rows, least_chars), least_chars), "suspected-lines")
    holders = suspects.groupBy("digest", "line").agg(F.sum(F.size("keys")).alias("n"), F.max(F.array_max("keys")).alias("last"))
    repeated = stored(holders.where(F.col("n") >= least_documents).select("digest", "last"), "repeated-lines")
    losing = suspects.select("digest", "keys").join(repeated, "digest").select("digest", "last", F.explode("keys").alias("key"))
    gone = losing.where("key <> last").groupBy("key").agg(F.collect_set("digest").alias("gone"))
    gone = stored(gone, "lines-to-drop")
    perhaps, untouched = split_by_match(rows, gone, "key")
    line_ends = F.length("body") - F.length(F.translate("body", "\n", ""))
    untouched = untouched.select("key", (line_ends + 1).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"), F.col("body").alias("kept_text"))
    left = untouched.unionByName(_without_lines(perhaps.join(gone, "key", "left")))
    return left.select(F.when(F.col("key") > NO_KEY, F.col("key")).alias(key), "n_lines", "n_dropped", "kept_text")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its lines, how many of them went because other documents hold them too, and a digest of the rest."""
    left = drop_repeated_lines(documents(spark, tables_dir))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
