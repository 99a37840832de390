"""Texts are handed to Python in portions, so a task's memory does not grow with the rows of a batch."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tidysignal.llm import tables


def test_a_large_batch_is_worked_on_in_portions(spark):
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long text "), 50_000).alias("text"))

    def together(texts):
        return [pa.array([sum(map(len, texts))] * len(texts), pa.int64())]

    rows = tables.add_from_text(docs, "text", "held long", together, ["doc_id"]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(40))
    assert max(r.held for r in rows) <= tables.PORTION_BYTES


def test_portions_keep_every_row():
    texts = ["", None, "a" * tables.PORTION_BYTES, "b"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    assert [t for part in tables.portions(batch, 0) for t in part.column(0).to_pylist()] == texts
    assert list(tables.portions(batch.slice(0, 0), 0)) == []
