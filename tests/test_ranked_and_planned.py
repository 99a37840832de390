"""Load targets, periods, window refinement, coverage, region counts, samples and QA rankings against rows written by hand."""

from __future__ import annotations

import datetime as dt
import json

from tests.payload_cases import envelope, series
from tests.tables import T0, entity_page, write_tables
from tidysignal.operators import windows as W
from tidysignal.plans import catalog_job, discovery, long_table

UTC = dt.timezone.utc
DAY = 86_400
FEBRUARY = dt.datetime(2026, 2, 1, tzinfo=UTC)

CATALOG = ("level string, entity_type string, entity_id string, entity_name string, parent_country_id string, metric string, unit string, "
           "coverage_min_ts bigint, coverage_max_ts bigint")


def test_targets_and_their_periods(spark):
    start = int(FEBRUARY.timestamp())
    rows = [("country", "country", "A", "", None, "m", "u", start, start + 5 * DAY), ("country", "country", "B", "Bee", None, "m", None, None, None),
            ("country", "country", "B", "Bee", None, "n", None, start - 90 * DAY, start - 60 * DAY), ("region", "region", "7", None, "A", "m", None, start, None)]
    catalog = spark.createDataFrame(rows + rows[:1], CATALOG)

    def keys(**chosen):
        return sorted((r.entity_id, r.metric) for r in W.select_targets(catalog, **chosen).collect())

    assert keys() == keys(metrics=["all"]) == keys(metrics=[" "]) == [("7", "m"), ("A", "m"), ("B", "m"), ("B", "n")]
    assert keys(level="region") == [("7", "m")] and keys(metrics=["n "]) == [("B", "n")]
    assert keys(limit_entities=1) == [("7", "m"), ("A", "m")] and keys(limit_entities=-1) == []
    targets = W.select_targets(catalog)
    assert {r.entity_id: r.entity_name for r in targets.collect()} == {"A": "A", "B": "Bee", "7": "7"}

    def periods(first, incremental=False):
        last = spark.createDataFrame([("country", "B", "m", FEBRUARY + dt.timedelta(days=3))], "level string, entity_id string, metric string, last_ts timestamp")
        found = W.resolve_bounds(targets, last, first, FEBRUARY + dt.timedelta(days=10), incremental).collect()
        return {(r.entity_id, r.metric): tuple(int((t.replace(tzinfo=UTC) - FEBRUARY).total_seconds()) for t in r[3:5]) for r in found}

    assert periods(FEBRUARY) == {("A", "m"): (0, 6 * DAY), ("B", "m"): (0, 10 * DAY), ("7", "m"): (0, 10 * DAY)}
    assert periods(None) == {("A", "m"): (0, 6 * DAY), ("B", "m"): (-20 * DAY, 10 * DAY), ("B", "n"): (-90 * DAY, -59 * DAY), ("7", "m"): (0, 10 * DAY)}
    assert periods(FEBRUARY, True)["B", "m"] == (3 * DAY + 1, 10 * DAY)


def test_too_large_months_are_refined(spark):
    start = int(FEBRUARY.timestamp())

    def logged(first, last, size, error=None, code="A"):
        params = json.dumps({"datasource": "m", "from": start + first * DAY, "until": start + last * DAY})
        return T0, "GET", f"https://x.invalid/v2/signals/raw/country/{code}", params, 1, 200, size, 1.0, error

    log = spark.createDataFrame(
        [logged(0, 28, 9_000_000), logged(7, 14, None, "response too large"), logged(8, 9, 5_000_001), logged(0, 7, 5_000_000), logged(0, 28, 1, code="B")],
        "logged_at timestamp, method string, url string, params string, attempt int, status int, bytes bigint, duration_ms double, error string")
    months = spark.createDataFrame([("country", code, "m", FEBRUARY, FEBRUARY + dt.timedelta(days=28)) for code in "AB"],
                                   "level string, entity_id string, metric string, window_start timestamp, window_end timestamp")
    found = {(r.entity_id, r.grain, (r.window_start.replace(tzinfo=UTC) - FEBRUARY).days): r.status for r in W.adaptive_tiles(months, log).collect()}
    assert found == {("A", "month", 0): "split", ("B", "month", 0): "accepted", **{("A", "week", d): "split" if d == 7 else "accepted" for d in (0, 7, 14, 21)},
                     **{("A", "day", d): "error" if d == 8 else "accepted" for d in range(7, 14)}}


def test_cached_and_inferred_coverage_and_region_counts(spark, scratch):
    countries = [{"code": c, "name": c, "type": "country", "attrs": {}} for c in ("GH", "TG", "NE")]
    regions = [{"code": str(i), "name": str(i), "type": "region", "attrs": {"country_code": "GH" if i < 3 else "NE"}} for i in range(1, 5)]
    pages = [(1, "country", 0, T0, entity_page("country", countries)), (2, "region", 0, T0, entity_page("region", regions[:2], related_to="country/GH")),
             (3, "region", 0, T0, entity_page("region", regions[2:], related_to="country/NE"))]
    start = int(T0.replace(tzinfo=UTC).timestamp()) - 3600
    payload = (1, "country/m/GH/1_2.json", T0, envelope([[series([None, 1, 2, None], datasource="m", start=start)]]))
    cached = {"earliest_ts": 5, "latest_ts": 9, "status": "latest_only", "method": "probe", "checked_at_utc": "2025-01-01"}
    cache = [("country|GH|query-vol", json.dumps(cached)), ("region|1|m", "null"), ("country|XX|m", json.dumps(cached))]
    root = write_tables(spark, scratch, [payload], entity_pages=pages, cache=cache, requested=[(1, "gh", None, None, None), (2, "TG", None, True, None)])
    assert {r.country_id: r.n_regions for r in discovery.region_counts(spark, root).collect()} == {"GH": 2, "TG": 0}
    found = {(r.entity_id, r.metric): tuple(r)[3:] for r in catalog_job.merge_coverage_cache(spark, root).collect()}
    assert len(found) == 8 and found["GH", "query-vol"] == (5, 9, "latest_only", "cache")
    assert found["GH", "m"] == (start + 600, start + 1200, "ok", "probe") and found["1", "m"] == (None, None, "no_recent_data", "probe")
    assert {r.entity_id for r in catalog_job.merge_coverage_cache(spark, root, refresh=True).where("coverage_source = 'cache'").collect()} == set()
