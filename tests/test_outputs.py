"""Written results, read back: panels, closed months, QA and discovery, on small landed tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.tables import T0, write_tables
from tidysignal.plans import closeout
from tidysignal.sources.listings import attrs_json

MAY, JUNE = 1_777_593_600, 1_780_272_000  # first of the month in 2026


def payload(number: int, start: int, values: list, code: str = "GH", kind: str = "country"):
    series = {"entityType": kind, "entityCode": code, "entityName": code, "datasource": "m", "from": start, "until": start + 3600 * len(values),
              "step": 3600, "nativeStep": 3600, "values": values}
    return number, f"{kind}/m/{code}/{start}_{start + 86400}.json", T0, json.dumps({"data": [[series]]})


LANDED = [
    payload(1, MAY, [1, 2, None]), payload(2, JUNE - 7200, [5, 6, 7, 8]), payload(3, JUNE + 7200, [9, 10]), payload(4, JUNE, [3], "9", "region"),
]


def test_close_month(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables", LANDED)
    june = closeout.close_month(spark, root)
    assert len(june.columns) == 20
    assert sorted((r.entity_id, r.value, r.duplicate_key_count) for r in june.collect()) == [
        ("9", 3.0, 1), ("GH", 7.0, 1), ("GH", 8.0, 1), ("GH", 9.0, 1), ("GH", 10.0, 1)]
    with pytest.raises(ValueError, match="current"):
        closeout.close_month(spark, root, "2026-07")
    with pytest.raises(ValueError, match="future"):
        closeout.close_month(spark, root, "2026-08", allow_current=True)


def test_separators_of_nested_attributes(spark):
    attrs = {"b": [1, "x,y:z", {"q\"": None, "p": [True, -1.5]}], "a": {}, "é": "\\,:"}
    body = spark.createDataFrame([(json.dumps(attrs),), ("[1]",)], "t string")
    found = [r[0] for r in body.select(attrs_json(F.parse_json("t"))).collect()]
    assert found == [json.dumps(attrs, sort_keys=True), "{}"]
