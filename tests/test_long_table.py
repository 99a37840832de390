"""Long table: enrichment, exact collapse, key de-duplication, against rows written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.payload_cases import EXPECTED, POINT_CASES, case_payloads, envelope, series
from tests.tables import T0, write_tables
from tidysignal.operators import dedupe as D
from tidysignal.plans import long_table as LT


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("long")), case_payloads())


def test_boundary_point_and_exact_repeats(spark, root):
    long = {(r.level, r.entity_id, r.timestamp_utc.timestamp()): r for r in LT.build_long_table(spark, root).collect()}
    shared = long[("region", "9", 1_700_001_200)]
    assert shared.duplicate_key_count == 2
    assert shared.raw_file == "region/m/9/1700000000_1700001200.json" and shared.value == 3.0
    repeated = long[("region", "8", 1_700_000_000)]
    assert repeated.duplicate_key_count == 1 and repeated.value == 7.0


def test_enrichment_and_units(spark, root):
    long = LT.build_long_table(spark, root)
    region = long.where("entity_id = '9'").select("entity_name", "parent_country_id", "parent_country_name", "unit").distinct()
    assert region.collect()[0].asDict() == {
        "entity_name": "Ghana", "parent_country_id": "GH", "parent_country_name": "Ghana", "unit": "Percentage"}
    units = {(r.metric, r.datasource): r.unit for r in LT.resolve_units(spark, root).collect()}
    assert units[("m__item", "m")] == "Percentage"
    assert units[("query-vol__SEARCH_WEB", "query-vol")] == ""
    assert units[("unknown", "unknown")] is None


def test_rows_written_by_hand(spark, root):
    start = 1_700_000_000
    expected = {
        (start, "country", f"C{i:02d}", metric, variant): (value, f"country/m/C{i:02d}/1700000000_1700000600.json", 1)
        for i, rows in enumerate(EXPECTED)
        for metric, value, variant, _ in rows
    }
    first, second = "region/m/9/1700000000_1700001200.json", "region/m/9/1700001200_1700002400.json"
    search = "country/query-vol/E3/100_200.json"
    expected |= {
        (start, "country", "E2", "m", ""): (5.0, "country/m/E2/odd-name.json", 1),
        (start + 600, "country", "E2", "m", ""): (None, "country/m/E2/odd-name.json", 1),
        (start, "country", "E3", "query-vol__SEARCH_WEB", ""): (1.5, search, 1),
        (start + 600, "country", "E3", "query-vol__SEARCH_WEB", ""): (None, search, 1),
        (start, "country", "E7", "unknown", ""): (1.0, "country/m/E7/100_200.json", 1),
        (start + 600, "country", "E7", "unknown", ""): (2.0, "country/m/E7/100_200.json", 1),
        (start, "region", "9", "m", ""): (1.0, first, 1),
        (start + 600, "region", "9", "m", ""): (2.0, first, 1),
        (start + 1200, "region", "9", "m", ""): (3.0, first, 2),
        (start + 1800, "region", "9", "m", ""): (4.0, second, 1),
        (start, "region", "8", "m", ""): (7.0, "region/m/8/1700000000_1700000600.json", 1),
    }
    got = {
        (int(r.timestamp_utc.timestamp()), r.level, r.entity_id, r.metric, r.series_variant): (r.value, r.raw_file, r.duplicate_key_count)
        for r in LT.build_long_table(spark, root).collect()
    }
    assert got == expected


def test_dedupe_is_idempotent_and_partition_independent(spark, root):
    rows = LT.point_rows(spark, root)
    once = D.dedupe_long_keys(rows)
    shuffled = D.dedupe_long_keys(rows.repartition(7, "raw_file").sortWithinPartitions(F.rand(3)))
    cols = [*D.LONG_COLUMNS, "duplicate_key_count"]
    assert once.select(*cols).exceptAll(shuffled.select(*cols)).count() == 0
    again = D.dedupe_long_keys(
        once.withColumn("repeat_risk", F.lit(False)).withColumn("series_pos", F.lit(0))
        .withColumn("point_pos", F.lit(0)).withColumn("item_pos", F.lit(0)).withColumn("key_pos", F.lit(0))
    )
    assert again.drop("duplicate_key_count").exceptAll(once.drop("duplicate_key_count")).count() == 0


def test_long_table_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    long = LT.build_long_table(spark, odd)
    keys = long.groupBy(*D.POINT_KEY).count().where("count > 1").count()
    assert keys == 0
    rows = long.count()
    assert rows > 0
    assert long.where("duplicate_key_count < 1").count() == 0


@pytest.fixture(scope="module")
def months(spark, tmp_path_factory):
    """Files that cover parts of three months and overlap; the series are made up for the test."""
    day, start = 86_400, 1_769_500_000
    bodies = [
        envelope([[series(POINT_CASES * 4, datasource="m", step=day, start=start + i * 20 * day, code=code, etype=level)]])
        for i in range(3) for code, level in (("GH", "country"), ("9", "region"))
    ]
    rows = [(i, f"country/m/GH/{i}_99.json", T0, body) for i, body in enumerate(bodies)]
    return write_tables(spark, str(tmp_path_factory.mktemp("months")), rows)


def test_series_over_several_months_keep_their_points(spark, months):
    whole = D.dedupe_long_keys(LT.point_rows(spark, months))
    dealt = LT.build_long_table(spark, months)
    assert dealt.columns == whole.columns
    assert sorted(map(str, dealt.collect())) == sorted(map(str, whole.collect()))
    assert dealt.where("duplicate_key_count > 1").count() > 0


@pytest.mark.parametrize("job", [
    LT.build_long_table, LT.collapse_exact_duplicates,
])
def test_points_are_not_shuffled(spark, months, job):
    """Packed series move, points do not: no exchange is dealt by time."""
    plan = job(spark, months)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("month#" in line for line in dealt)
    assert not any("timestamp_utc#" in line or "day#" in line for line in dealt)
