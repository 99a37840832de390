"""Series at any depth and in document order, and NaN points; all documents are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.payload_cases import envelope, series
from tidysignal.operators import expand as X
from tidysignal.operators import series as S
from tidysignal.sources import payloads as P


def parsed(spark, bodies):
    rows = [(i, f"country/m/X/{i}_9.json", body) for i, body in enumerate(bodies)]
    return P.parsed_payloads(spark.createDataFrame(rows, "payload_id long, raw_file string, body string").withColumn("landed_at", F.now()))


@pytest.mark.parametrize("depth", [0, 3, 6, 7, 20, 40, 200])
def test_any_depth(spark, depth):
    node = series([1], code="D")
    for _ in range(depth):
        node = [node]
    found = S.find_series_objects(parsed(spark, [envelope(node)])).collect()
    assert [(r.series_pos, r.entity_code) for r in found] == [(0, "D")]


def test_document_order(spark):
    data = [{"b": series([1], code="B"), "a": [series([1], code="A1"), {"z": series([1], code="A2")}], "c": 5}, series([1], code="L")]
    found = S.find_series_objects(parsed(spark, [envelope(data), envelope([[series([1], code="P")]]), "[]", "{}", '{"data": null}'])).collect()
    assert sorted((r.payload_id, r.series_pos, r.entity_code) for r in found) == [
        (0, 0, "B"), (0, 1, "A1"), (0, 2, "A2"), (0, 3, "L"), (1, 0, "P")]


def test_nan_is_data_without_a_value(spark):
    body = json.dumps({"data": [series([float("nan"), None, [[float("nan")]], 2.5, {"k": float("nan")}], datasource="m")]})
    docs = parsed(spark, [body])
    assert [r.has_data for r in S.point_has_data(docs).orderBy("point_pos").collect()] == [True, False, True, True, True]
    rows = X.expand_points(S.explode_points(S.series_with_headers(docs))).orderBy("point_pos").collect()
    assert [(r.point_pos, r.metric, r.value) for r in rows] == [(0, "m", None), (1, "m", None), (2, "m", None), (3, "m", 2.5), (4, "m__k", None)]


def test_lists_of_series_with_and_without_points(spark):
    """Series count whatever their values are; an object that lacks a key does not, and its neighbours stay."""
    def made_up(code, values):
        return {"entityType": "country", "entityCode": code, "datasource": "d", "from": 0, "until": 0, "step": 60, "values": values}

    lacking = {"entityType": "country", "entityCode": "X"}
    shapes = [
        [[made_up("A", [1, None]), made_up("B", [])], [made_up("C", None)], []],
        [[made_up("A", [None])], [lacking, made_up("B", {"v": 1})], made_up("C", "text")],
        [],
        [None, [made_up("A", [[2]])]],
    ]
    rows = [(i, f"country/d/A/{i}_9.json", None, json.dumps({"data": data})) for i, data in enumerate(shapes)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, raw_file string, landed_at timestamp, body string")
    heads = S.series_headers(P.parsed_payloads(payloads)).orderBy("payload_id", "series_pos").collect()
    assert [(r.payload_id, r.entity_id, r.n_values) for r in heads] == [
        (0, "A", 2), (0, "B", 0), (0, "C", 0), (1, "A", 1), (1, "B", 0), (1, "C", 0), (3, "A", 1),
    ]
