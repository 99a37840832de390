"""Exact duplicates, found by exchanging Golomb-coded fingerprints instead of texts.

Every block of rows sends its distinct, shortened fingerprints to the owners of
their value ranges, as sorted gaps in a few bits each.  An owner answers with a
bitmap of those that other blocks sent too.  Only rows marked so, or repeated
inside their own block, are suspects; their texts are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidysignal.llm.tables import documents, stored
from tidysignal.operators.joins import split_by_match

SPARE_BITS = 8  # one distinct text in 2 ** SPARE_BITS is suspected wrongly, and cleared by the comparison
OWNED = 1 << 19  # fingerprints an owner gets, on average
LEAST_OWNER_BITS = 4
ROWS_OF_TASK = 1 << 40


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Strictly rising values >= 0 as (remainder bits, code): gaps with unary quotients, then all remainders."""
    gaps = np.diff(values, prepend=-1) - 1
    low = max(0, int(log2(max(1.0, 0.69 * float(gaps.mean())))))
    ends = np.cumsum((gaps >> low) + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    remainders = (gaps[:, None] >> np.arange(low)) & 1
    return low, np.packbits(np.concatenate([unary, remainders.ravel().astype(np.uint8)])).tobytes()


def golomb_decode(size: int, low: int, code: bytes) -> np.ndarray:
    """The ``size`` values that :func:`golomb_encode` coded."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ones = np.flatnonzero(bits)[:size]
    start = ones[-1] + 1
    remainders = bits[start : start + size * low].reshape(size, low).astype(np.int64) @ (1 << np.arange(low))
    return np.cumsum((((np.diff(ones, prepend=-1) - 1) << low) | remainders) + 1) - 1


def _coded_blocks(docs: DataFrame, text: str, key: str, bits: int, owner_bits: int) -> DataFrame:
    """Stored rows of two kinds: one per row of ``docs`` with its place in a block, and one per block and owner with a code."""
    body = F.coalesce(F.col(text), F.lit(""))
    hashed = docs.select(F.col(key).alias("key"), F.sha2(body, 256).alias("digest"), F.xxhash64(body).alias("print"))
    added = "row long, block long, owner long, place int, repeated boolean, size int, low int, code binary"
    fields = StructType([StructField(f.name, f.dataType) for f in [*hashed.schema, *StructType.fromDDL(added)]])
    names = fields.names

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() * ROWS_OF_TASK
        for batch in batches:
            if not batch.num_rows:
                continue
            prints = batch.column(2).to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            values, at, counts = np.unique(prints.astype(np.int64), return_inverse=True, return_counts=True)
            owners = values >> (bits - owner_bits)
            own, starts, sizes = np.unique(owners, return_index=True, return_counts=True)
            place = np.arange(len(values)) - np.repeat(starts, sizes)
            rows = batch.num_rows
            columns = [
                *batch.columns, pa.array(block + np.arange(rows)), pa.array(np.full(rows, block)),
                pa.array(owners[at]), pa.array(place[at].astype(np.int32)), pa.array(counts[at] > 1),
            ]
            yield _batch(columns, rows, fields, names)
            codes = [golomb_encode(values[s : s + n] - (o << (bits - owner_bits))) for o, s, n in zip(own, starts, sizes)]
            columns = [None] * 4 + [pa.array(np.full(len(own), block)), pa.array(own), None, None]
            columns += [pa.array(sizes.astype(np.int32)), pa.array([c[0] for c in codes], pa.int32()), pa.array([c[1] for c in codes], pa.binary())]
            yield _batch(columns, len(own), fields, names)
            block += rows

    return stored(hashed.mapInArrow(code, fields), "coded-fingerprints")


def _batch(columns: list, rows: int, fields: StructType, names: list[str]) -> pa.RecordBatch:
    """A batch with nulls for the columns left out."""
    from pyspark.sql.pandas.types import to_arrow_type

    columns = columns + [None] * (len(names) - len(columns))
    kinds = [to_arrow_type(f.dataType) for f in fields]
    return pa.RecordBatch.from_arrays([pa.nulls(rows, k) if c is None else c for c, k in zip(columns, kinds)], names=names)


def _repeated_elsewhere(codes: pa.Table) -> pa.Table:
    """An owner's answers: per block a bitmap, in words of 64 bits, of the fingerprints that another block sent too."""
    sent = [golomb_decode(*row) for row in zip(*(codes.column(c).to_pylist() for c in ("size", "low", "code")))]
    _, at, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    marks = np.split(counts[at] > 1, np.cumsum([len(s) for s in sent])[:-1])
    words = [np.packbits(np.pad(m, (0, -len(m) % 64)), bitorder="little").view(np.int64) if m.any() else None for m in marks]
    answers = codes.select(["block", "owner"]).append_column("marks", pa.array([w if w is None else w.tolist() for w in words], pa.list_(pa.int64())))
    return answers.filter(pa.array([w is not None for w in words]))


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: key, keep_id, group_size, kept and the text's SHA-256 ``digest``.

    Of rows with equal texts the one with the largest key stays (a null key is
    the smallest; one of several rows with that key).  A null text counts as empty.
    """
    rows = max(1, docs.count())
    owner_bits = max(LEAST_OWNER_BITS, ceil(log2(rows / OWNED)))
    bits = min(62, max(owner_bits, ceil(log2(rows))) + SPARE_BITS)
    blocks = _coded_blocks(docs, text, key, bits, owner_bits)
    codes = blocks.where("code is not null").select("block", "owner", "size", "low", "code")
    answers = codes.groupBy("owner").applyInArrow(_repeated_elsewhere, "block long, owner long, marks array<long>")
    placed = blocks.where("code is null")
    marked = F.getbit(F.get("marks", F.shiftright("place", 6)), F.col("place").bitwiseAND(63)) == 1
    suspects = placed.join(answers, ["block", "owner"], "left").where(F.col("repeated") | marked)
    suspects = stored(suspects.select("print").distinct(), "suspects")
    body = docs.select(F.coalesce(F.col(text), F.lit("")).alias("body"))
    compared = body.withColumn("print", F.xxhash64("body")).join(suspects, "print", "left_semi").groupBy("body").count()
    equal = stored(compared.where("count > 1").select(F.sha2("body", 256).alias("digest")), "equal-texts")
    copies, others = split_by_match(placed.select("key", "digest", "row"), equal, "digest")
    last = F.max(F.struct("key", "row")).alias("last")
    groups = copies.groupBy("digest").agg(last, F.count("*").alias("group_size")).join(equal, "digest", "left_semi")
    found = copies.join(stored(groups, "copies"), "digest", "left")
    return found.unionByName(others, allowMissingColumns=True).select(
        F.col("key").alias(key),
        F.when(F.col("last").isNull(), F.col("key")).otherwise(F.col("last.key")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row for each distinct text, chosen as in :func:`exact_duplicates`."""
    verdicts = exact_duplicates(docs, text, key).groupBy(F.col(key).alias("__key"), F.col("digest").alias("__digest"))
    changed = stored(verdicts.agg(F.max("kept").alias("stays"), F.count("*").alias("n")).where("not stays or n > 1"), "repeated-texts")
    perhaps, untouched = split_by_match(docs, changed.withColumnRenamed("__key", key), key)
    hashed = perhaps.withColumn("__own", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    same = (F.col("__own") == F.col("__digest")) & F.col(key).eqNullSafe(F.col("__key"))
    left = hashed.join(changed, same, "left_anti")
    repeated = changed.where("stays")
    if not repeated.isEmpty():  # whole rows that occur more than once
        left = left.unionByName(hashed.join(repeated, same, "left_semi").dropDuplicates([key, "__own"]))
    return untouched.unionByName(left.select(docs.columns))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays in its place, and how many have its text."""
    found = exact_duplicates(documents(spark, tables_dir))
    return found.withColumnRenamed("digest", "text_sha256")
