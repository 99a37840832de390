"""Quality classifier: accuracy on held-out labels and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidysignal.llm import quality


def test_accuracy_against_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    judged = quality.judge_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_odd_rows(spark):
    rows = [(None, None, "x"), (1, "", "y"), (1, " \n", "y"), (2, "A plain sentence of a few words.", None)] + [(3, "SHOUT!! " * 60, "z")] * 2
    rows += [(i, f"This is sentence number {i} of an ordinary text. It has another one.", "z") for i in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    assert quality.score_quality(docs).count() == len(rows)
    left = quality.keep_good(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {2, *range(10, 60)}
    assert quality.keep_good(docs.limit(0)).count() == 0
