"""Catalog keys and load plans against rows written by hand; all tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tests.payload_cases import envelope, series
from tests.tables import T0, entity_page, write_tables
from tidysignal.operators import windows as W
from tidysignal.plans import catalog_job, load_plan

UTC = dt.timezone.utc
TARGET = ("country", "GH", "m")


def test_region_under_two_countries_and_optional_country(spark, scratch):
    countries = [{"code": c, "name": c, "type": "country", "attrs": {}} for c in ("GH", "TG")]
    region = [{"code": "9", "name": "Nine", "type": "region", "attrs": {}}]
    pages = [(1, "country", 0, T0, entity_page("country", countries)),
             (2, "region", 0, T0, entity_page("region", region, related_to="country/TG")),
             (3, "region", 0, T0, entity_page("region", region, related_to="country/GH"))]
    payload = (1, "country/m/GH/1_2.json", T0, envelope([[series([1], datasource="m")]]))
    root = write_tables(spark, scratch, [payload], entity_pages=pages, requested=[(1, "GH", None, None, None), (2, "TG", None, None, True)])
    rows = catalog_job.build_entity_catalog(spark, root, include_optional=True).collect()
    found = sorted((r.level, r.entity_id, r.metric, r.parent_country_id, r.coverage_status, r.coverage_source) for r in rows)
    assert found == [(level, code, metric, parent, "no_recent_data", "probe")
                     for level, code, parent in (("country", "GH", None), ("country", "TG", None), ("region", "9", "GH"))
                     for metric in ("m", "query-vol")]


def test_landed_month_is_not_refined(spark):
    start, end = dt.datetime(2024, 2, 1, tzinfo=UTC), dt.datetime(2024, 4, 1, tzinfo=UTC)
    march = dt.datetime(2024, 3, 1, tzinfo=UTC)
    bounds = spark.createDataFrame([(*TARGET, start, end)], "level string, entity_id string, metric string, period_start timestamp, period_end timestamp")

    def seconds(*times):
        return [int(t.timestamp()) for t in times]

    first_week = (march, march + dt.timedelta(days=7))
    first_day = (march, march + dt.timedelta(days=1))
    logged = [("https://x.test/signals/country/GH", json.dumps({"datasource": "m", "from": a, "until": b}), 9_000_000, None)
              for a, b in map(lambda w: seconds(*w), [(start, march), (start, start + dt.timedelta(days=7)), (march, end), first_week, first_day])]
    log = spark.createDataFrame(logged, "url string, params string, bytes long, error string")
    landed = spark.createDataFrame([("country/m/GH/{}_{}.json".format(*seconds(start, march)),)], "raw_file string")

    plan = W.plan_windows(bounds, landed, log).collect()
    count = {}
    for r in plan:
        count[r.grain, r.status] = count.get((r.grain, r.status), 0) + 1
    # February has landed; March goes into five weeks, the first of them into seven days, one too large.
    assert count == {("month", "skipped"): 1, ("month", "split"): 1, ("week", "split"): 1, ("week", "planned"): 4,
                     ("day", "error"): 1, ("day", "planned"): 6}
    again = W.plan_windows(bounds, landed, log, overwrite=True, grain="week").collect()
    assert {r.grain for r in again} == {"week", "day"} and "skipped" not in {r.status for r in again}


def test_last_time_comes_from_the_series_header(spark, scratch):
    payloads = [(1, "country/m/GH/1_2.json", T0, envelope([[series([1, None, None], datasource="m", step=600)]])),
                (2, "country/m/GH/3_4.json", T0, envelope([[series([1], datasource="m", start=1_600_000_000), series([], datasource="n")]]))]
    root = write_tables(spark, scratch, payloads)
    rows = load_plan.last_processed(spark, root).selectExpr("level", "entity_id", "metric", "unix_timestamp(last_ts) AS t").collect()
    assert [tuple(r) for r in rows] == [("country", "GH", "m", 1_700_001_200)]
