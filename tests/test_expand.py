"""Point expansion, series search, headers and quarantine on hand-written payloads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.payload_cases import EXPECTED, POINT_CASES, case_payloads
from tests.tables import write_tables
from tidysignal.functions import variant as V
from tidysignal.plans import long_table as LT


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("cases")), case_payloads())


def _rows_of(df, payload_id):
    rows = df.where(f"payload_id = {payload_id}").orderBy("point_pos", "item_pos", "key_pos").collect()
    return [(r.metric, r.value, r.series_variant, r.source_fields_json) for r in rows]


def test_every_point_shape(spark, root):
    expanded = LT.expanded_points(spark, root).cache()
    for i, expected in enumerate(EXPECTED):
        assert _rows_of(expanded, i) == expected, f"case {i}: {POINT_CASES[i]!r}"


def test_shape_split_is_complete(spark, root):
    """Scalar, list and object-point rows together are all expanded rows."""
    point = ["payload_id", "series_pos", "point_pos"]
    total = LT.expanded_points(spark, root).count()
    scalar = LT.expand_scalar_points(spark, root).count()
    listed = LT.expand_list_points(spark, root)
    objects = LT.expand_agg_values(spark, root).unionByName(LT.expand_keyed_objects(spark, root))
    object_points = objects.join(listed.select(*point).distinct(), point, "left_anti").count()
    assert total == scalar + listed.count() + object_points


def test_file_level_cases(spark, root):
    long = LT.expanded_points(spark, root)
    assert long.where("payload_id in (100, 101, 104, 105, 106)").count() == 0
    wrapped = long.where("payload_id = 102").orderBy("point_pos").collect()
    assert [(r.value, r.raw_window_start_ts) for r in wrapped] == [(5.0, None), (None, None)]
    nan = long.where("payload_id = 103").orderBy("point_pos").collect()
    assert [(r.metric, r.subtype, r.value) for r in nan] == [
        ("query-vol__SEARCH_WEB", "SEARCH WEB", 1.5), ("query-vol__SEARCH_WEB", "SEARCH WEB", None)]
    assert {r.datasource for r in long.where("payload_id = 107").collect()} == {"unknown"}


def test_quarantine_and_scan(spark, root):
    bad = {(r.payload_id, r.reason) for r in LT.quarantine_bad_payloads(spark, root).collect()}
    assert bad == {(104, "invalid_json"), (105, "not_object")}
    scanned = {r.payload_id: r for r in LT.scan_payload_files(spark, root).collect()}
    assert 106 not in scanned
    assert scanned[102].raw_window_start_ts is None and scanned[108].raw_window_end_ts == 1_700_001_200
    assert (scanned[108].level, scanned[108].datasource_dir, scanned[108].entity_dir) == ("region", "m", "9")


def test_series_headers_defaults(spark, root):
    h = {r.payload_id: r for r in LT.series_headers(spark, root).collect()}
    assert h[102].step_seconds == 600 and h[102].n_values == 2
    assert h[101].step_seconds == 0
    assert h[107].datasource == "unknown"
    assert h[103].metric_base == "query-vol__SEARCH_WEB"
    found = LT.find_series_objects(spark, root).where("payload_id = 110").orderBy("series_pos").collect()
    assert [r.series_pos for r in found] == [0, 1]


def test_has_data_and_bounds(spark, root):
    flags = {(r.payload_id, r.point_pos): r.has_data for r in LT.point_has_data(spark, root).collect()}
    # null, number, bool, string, [], [null], [3, 4.5], ...
    assert [flags[(i, 0)] for i in range(8)] == [False, True, True, False, False, False, True, True]
    assert flags[(12, 0)] is False and flags[(14, 0)] is True
    bounds = {r.payload_id: r for r in LT.payload_time_bounds(spark, root).collect()}
    assert bounds[0].any_data is False and bounds[0].min_ts is None
    assert (bounds[108].min_ts, bounds[108].max_ts) == (1_700_000_000, 1_700_001_200)
    assert bounds[101].any_data is True and bounds[101].min_ts is None


def test_labels_and_dimensions(spark, root):
    labels = {(r.dimensions_json, r.item_pos): r.series_variant for r in LT.variant_labels(spark, root).collect()}
    assert labels[('{"kind":"A/B"}', 0)] == "kind=A_B"
    assert labels[("{}", 0)] == "item=0"
    dims = {r.dimensions_json for r in LT.dimension_json(spark, root).collect()}
    assert '{"flag":true,"n":null,"o":{"z":1}}' in dims


def test_deep_nesting(spark, tmp_path):
    from tests.payload_cases import deep_payloads

    deep_root = write_tables(spark, str(tmp_path), deep_payloads())
    found = LT.find_series_objects(spark, deep_root).collect()
    assert [(r.series_pos, r.entity_code) for r in found] == [(0, "D1")]
    flags = [r.has_data for r in LT.point_has_data(spark, deep_root).orderBy("point_pos").collect()]
    assert flags == [False, True, False, False, True]


def test_jobs_compute_only_the_columns_they_use(spark, tmp_path):
    """Counting the items of points needs neither labels nor the JSON of dimensions."""
    root = write_tables(spark, str(tmp_path), case_payloads())
    places = LT.expanded_points(spark, root).select("point_pos", "item_pos", "key_pos")

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    for step, job in (("array_join", LT.variant_labels), ("StructsToJson", LT.dimension_json)):
        assert step in plan(job(spark, root)) and step not in plan(places)
    assert places.count() == LT.expanded_points(spark, root).count()


def test_type_text_tells_whether_lists_hold_data(spark):
    cases = {
        "[null, 1]": True, "[true]": True, "[1.5, 2]": True, '["7"]': False, "[null]": False, "[{}]": False, '[{"a": null}]': True,
        '[{}, "x"]': False, '["x", 3]': True, "[[], [null]]": False, "[[], [0]]": True, '[{}, {">": null}]': True, '{">": null}': True, "{}": False,
    }
    rows = spark.createDataFrame(list(cases.items()), "text string, expected boolean")
    found = rows.select("text", V.has_data(F.parse_json("text")).alias("found")).collect()
    assert {r.text: r.found for r in found} == cases
