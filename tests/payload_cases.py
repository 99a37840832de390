"""Hand-written payload documents covering every point shape and file-level case.

All documents here are made up for the tests.
"""

from __future__ import annotations

import json


def series(values, datasource="mesh-lat", subtype="", step=600, start=1_700_000_000, code="GH", etype="country", **extra):
    s = {
        "entityType": etype, "entityCode": code, "entityName": extra.pop("name", "Ghana"), "entityFqid": None,
        "datasource": datasource, "subtype": subtype, "from": start, "until": start + int(step) * len(values),
        "step": step, "nativeStep": extra.pop("native", step), "values": values,
    }
    s.update(extra)
    return s


def envelope(data) -> str:
    return json.dumps({"type": "signals", "metadata": {}, "requestParameters": {}, "error": None,
                       "perf": None, "data": data, "copyright": None})


# One point per documented value shape, each in its own series so positions stay simple.
POINT_CASES = [
    None,
    12,
    True,
    "x",
    [],
    [None],
    [3, 4.5],
    ["x", [1]],
    [{"team": "team-2", "agg_values": {"mean_latency": 1.5, "max": None, "bad": "s"}}],
    [{"agg_values": {}}],
    {"agg_values": {"a b": 1}, "n": None, "flag": True, "o": {"z": 1}},
    {"kind": "A/B", "v": 2, "w": None},
    {},
    {"agg_values": None},
    {"kind": "A"},
]

# Expected (metric, value, series_variant, source_fields_json) per case, base metric "m".
EXPECTED = [
    [("m", None, "", "{}")],
    [("m", 12.0, "", "{}")],
    [("m", None, "", '{"raw_type":"bool"}')],
    [("m", None, "", '{"raw_type":"str"}')],
    [("m", None, "", "{}")],
    [("m", None, "item=0", "{}")],
    [("m__item", 3.0, "item=0", "{}"), ("m__item", 4.5, "item=1", "{}")],
    [("m", None, "item=0", '{"raw_type":"str"}'), ("m", None, "item=1", '{"raw_type":"list"}')],
    [("m__max", None, "team=team-2", '{"team":"team-2"}'), ("m__mean_latency", 1.5, "team=team-2", '{"team":"team-2"}')],
    [("m", None, "item=0", "{}")],
    [("m__a_b", 1.0, "flag=True__n=None", '{"flag":true,"n":null,"o":{"z":1}}')],
    [("m__v", 2.0, "kind=A_B", '{"kind":"A/B"}'), ("m__w", None, "kind=A_B", '{"kind":"A/B"}')],
    [("m", None, "item=0", "{}")],
    [("m__agg_values", None, "item=0", "{}")],
    [("m", None, "kind=A", '{"kind":"A"}')],
]


def case_payloads():
    """Payload rows (payload_id, raw_file, landed_at, body): one file per point case, plus file-level cases."""
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = []
    for i, point in enumerate(POINT_CASES):
        body = envelope([[series([point], datasource="m", code=f"C{i:02d}")]])
        rows.append((i, f"country/m/C{i:02d}/1700000000_1700000600.json", t, body))
    extra = [
        # empty data: no rows
        (100, "country/m/E0/1_2.json", t, envelope([[]])),
        # step 0: no rows
        (101, "country/m/E1/1_2.json", t, envelope([[series([1, 2], datasource="m", code="E1", step=0)]])),
        # step as text, series nested one level deeper inside a wrapper object
        (102, "country/m/E2/odd-name.json", t, envelope([[{"wrap": series([5, None], datasource="m", code="E2", step="600")}]])),
        # subtype with blanks, NaN literal point
        (103, "country/query-vol/E3/100_200.json", t,
         envelope([[series([1.5, 2.5], datasource="query-vol", code="E3", subtype=" SEARCH WEB ")]]).replace("2.5", "NaN")),
        # truncated body: quarantined
        (104, "country/m/E4/100_200.json", t, envelope([[series([1], datasource="m", code="E4")]])[:40]),
        # top level not an object
        (105, "country/m/E5/100_200.json", t, "[1, 2]"),
        # not a payload file name
        (106, "country/m/E6/100_200.json.tmp", t, envelope([[series([1], datasource="m", code="E6")]])),
        # missing datasource -> unknown; two chunks sharing a boundary point for one key
        (107, "country/m/E7/100_200.json", t, envelope([[series([1, 2], datasource=None, code="E7")]])),
        (108, "region/m/9/1700000000_1700001200.json", t, envelope([[series([1, 2, 3], code="9", etype="region", datasource="m")]])),
        (109, "region/m/9/1700001200_1700002400.json", t,
         envelope([[series([30, 4], code="9", etype="region", datasource="m", start=1_700_001_200)]])),
        # the same series twice in one file: exact repeats collapse
        (110, "region/m/8/1700000000_1700000600.json", t,
         envelope([[series([7], code="8", etype="region", datasource="m"), series([7], code="8", etype="region", datasource="m")]])),
    ]
    return rows + extra


def deep_payloads():
    """Series wrapped six times (twelve levels) deep and has-data lists nested five levels deep (made up for the tests)."""
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    node = series([[[[[[None]]]]], [[[[[0]]]]], [[[[["x"]]]]], [[[[[{}]]]]], [[[[[{"a": None}]]]]]],
                  datasource="m", code="D1")
    for _ in range(6):
        node = {"wrap": [node]}
    return [(200, "country/m/D1/1700000000_1700003000.json", t, envelope([node]))]
