"""Compression of vectors to short codes, with codebooks learned by a member-resident Lloyd iteration.

A vector is cut into equal parts and each part is replaced by the number of its
nearest codebook entry.  While the codebooks are learned, the parts live in
blocks, partitioned by (position, entry, salt).  An owner keeps the members
whose entry stays the same, only parts that change entry go through the next
shuffle, and each entry is updated from the sums of its resident members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.llm.tables import stored
from tidysignal.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 27  # larger components count as this, so that sums of squares fit 64 bits
OWNED = 1 << 18  # vectors behind a salt
AT_ONCE = 1 << 14  # parts compared with a codebook at a time

BLOCKS = "position int, entry int, salt long, moved boolean, n long, sums array<long>, members binary"


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has components, all of them finite numbers."""
    v = F.col(vector)
    return table.where((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The components times SCALE, rounded down, one row per vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the index of the nearest entry, the lowest of equally near ones, and its squared distance."""
    found = []
    for at in range(0, len(parts), AT_ONCE):
        some = parts[at : at + AT_ONCE]
        apart = sum((some[:, j, None] - book[:, j]) ** 2 for j in range(parts.shape[1]))
        own = apart.argmin(axis=1)
        found.append((own, apart[np.arange(len(some)), own]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _blocks_by_entry(position: int, entries: np.ndarray, parts: np.ndarray, salt: int, before: int) -> Iterator[tuple]:
    """Rows of BLOCKS for the parts of one position, one per entry."""
    order = np.argsort(entries, kind="stable")
    own, starts = np.unique(entries[order], return_index=True)
    for entry, at in zip(own.tolist(), np.split(order, starts[1:])):
        members = parts[at]
        narrow = members.astype(np.int16 if np.abs(members).max() < 1 << 15 else np.int32)
        yield position, entry, salt, entry != before, len(members), members.sum(axis=0).tolist(), narrow.tobytes()


def _block_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 7, kinds)]
    return pa.record_batch(columns, names=["position", "entry", "salt", "moved", "n", "sums", "members"])


def _first_blocks(vectors: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """Every part of every vector, in blocks of those with the same nearest entry."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(batches, TaskContext.get().partitionId()):
            numbers = whole_numbers(batch.column(0))
            cut = numbers.reshape(len(numbers), len(books), -1)
            yield _block_batch([
                row for p, book in enumerate(books) for row in _blocks_by_entry(p, nearest(cut[:, p], book)[0], cut[:, p], i % salts, -1)
            ])

    return vectors.mapInArrow(assign, BLOCKS)


def _reassigned(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """The blocks after their members looked for the nearest entry again; ``moved`` marks those that change entry."""
    width = books.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in batch.select(["position", "entry", "salt", "n", "members"]).to_pylist():
                short = len(block["members"]) == 2 * width * block["n"]
                parts = np.frombuffer(block["members"], np.int16 if short else np.int32).reshape(-1, width).astype(np.int64)
                now = nearest(parts, books[block["position"]])[0]
                rows += _blocks_by_entry(block["position"], now, parts, block["salt"], block["entry"])
            yield _block_batch(rows)

    return blocks.mapInArrow(assign, BLOCKS)


def _at_owners(blocks: DataFrame) -> DataFrame:
    """The blocks stored anew, those of one owner together."""
    return stored(blocks.repartition("position", "entry", "salt"), "members")


def _updated(books: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Each entry replaced by the mean of its members, rounded down; one without members stays."""
    sums = [F.sum(F.get("sums", F.lit(j))).alias(f"sum{j}") for j in range(books.shape[2])]
    books = books.copy()
    for row in blocks.groupBy("position", "entry").agg(F.sum("n").alias("n"), *sums).collect():  # one row per entry
        books[row.position, row.entry] = [total // row.n for total in row[3:]]
    return books


def learn_codebooks(
    table: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks (part, entry, component) for the usable vectors of ``table``, in whole numbers.

    They start as the parts of the vectors with the smallest keys (null keys
    last, equal keys by their vectors), so a table of fewer than ``entries``
    vectors has shorter ones.  All vectors must have one length that ``parts``
    divides.
    """
    usable = usable_vectors(table, vector)
    first = usable.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).toArrow().column(1).combine_chunks()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    books = whole_numbers(first).reshape(len(first), parts, -1).transpose(1, 0, 2)
    blocks = None
    for _ in range(rounds):
        if blocks is None:
            blocks = _at_owners(_first_blocks(usable.select(vector), books, 1 + usable.count() // OWNED))
        else:
            assigned = stored(_reassigned(blocks, books), "reassigned-members")
            blocks = assigned.where("not moved").unionByName(_at_owners(assigned.where("moved")))
        books = _updated(books, blocks)
    return books


def encode_vectors(table: DataFrame, books: np.ndarray, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` of the usable vectors, with their ``code`` (an entry number per part) and squared ``error``."""
    usable = usable_vectors(table, vector).select(*[F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)], F.col(vector).alias("vector"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, len(books)), np.int16), np.zeros(batch.num_rows, np.int64)
            cut = whole_numbers(batch.column("vector")).reshape(batch.num_rows, len(books), -1) if batch.num_rows else codes[:, :, None]
            for p, book in enumerate(books if batch.num_rows else ()):
                codes[:, p], apart = nearest(cut[:, p], book)
                errors += apart
            columns = [*batch.columns[:-1], pa.array(codes.tolist(), pa.list_(pa.int16())), pa.array(errors)]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "code", "error"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in usable.schema[:-1])
    return usable.mapInArrow(encode, f"{kinds}, code array<smallint>, error long").withColumnsRenamed({f"kept{i}": c for i, c in enumerate(keep)})


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable embedding, and the error summed over those with its label."""
    table = read_table(spark, tables_dir, "embeddings")
    books = learn_codebooks(table)
    coded = stored(encode_vectors(table, books, keep=("vec_id", "label")), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c.cast("long")), 2, "0")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
