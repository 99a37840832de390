"""Text that must not end a job or lose its file; all of it is made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tidysignal.functions import text as T
from tidysignal.functions import variant as V
from tidysignal.sources import payloads as P


def test_labels(spark):
    rows = spark.createDataFrame([("Accra\n",), ("a b",), ("__",), ("ok-1",)], "s string").select(T.sanitize(F.col("s")).alias("s"))
    assert [r.s for r in rows.collect()] == ["Accra", "a_b", "unknown", "ok-1"]


def test_impossible_dates_are_errors(spark):
    texts = ["2026-02-30", "1700000000000000", "2026-02-28", "1700000000", "", "soon"]
    stamp, error = T.parse_dateish(F.col("s"))
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(stamp.isNotNull().alias("ok"), error.alias("error"))
    assert [(r.ok, r.error) for r in rows.collect()] == [(False, True), (False, True), (True, False), (True, False), (False, False), (False, True)]


def test_long_text_in_a_list(spark):
    bodies = [json.dumps(["x" * 100_000]), json.dumps(["x" * 100_000, 1]), json.dumps(['\\"1\\' * 3000])]
    rows = spark.createDataFrame([(b,) for b in bodies], "s string").select(V.has_data(F.try_parse_json("s")).alias("d"))
    assert [r.d for r in rows.collect()] == [False, True, False]


def test_leading_blanks_and_long_file_names(spark):
    rows = [(1, "c/m/X/1_2.json", " " * 70 + '{"data": []}'), (2, f"c/m/X/{'9' * 20}_5.json", "{}"), (3, "c/m/X/3_4.json", " [1]")]
    parsed = P.parsed_payloads(spark.createDataFrame(rows, "payload_id long, raw_file string, body string").withColumn("landed_at", F.now()))
    found = {r.payload_id: (r.is_object, r.raw_window_start_ts, r.raw_window_end_ts) for r in parsed.drop("doc").collect()}
    assert found == {1: (True, 1, 2), 2: (True, None, None), 3: (False, 3, 4)}
