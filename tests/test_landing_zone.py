"""Jobs over the stored landing zone give what they give over the bodies; documents are made up for the tests."""

from __future__ import annotations

import pytest

from tests.payload_cases import POINT_CASES, envelope, series
from tests.tables import T0, write_tables
from tidysignal.plans import long_table as LT

DAY = 86_400
START = 1_770_000_000


def landed() -> list[tuple]:
    bodies = [envelope([[series(POINT_CASES, datasource="m", start=START + i * DAY, code=f"C{i}")]]) for i in range(6)]
    bodies += ['{"data": [[', "[1]", envelope([[]]), envelope({"b": [series([1], datasource="b")], "a": series([2], datasource="a")})]
    bodies += [envelope([[series([1, 2], datasource="m", step=0)]]), bodies[0].replace("12", "NaN", 1)]
    return [(i, f"country/m/C{i}/{START + i * DAY}_{START + i * DAY + DAY}.json", T0, body) for i, body in enumerate(bodies)]


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("later", [0, 3])
def test_stored_zone_gives_the_same_long_table(spark, scratch, later):
    rows = landed()
    plain = write_tables(spark, f"{scratch}/plain", rows)
    zoned = write_tables(spark, f"{scratch}/zoned", rows[: len(rows) - later])
    status = LT.compact_landing_zone(spark, zoned, f"{zoned}/parsed_payloads.parquet")
    assert rows_of(status) == rows_of(LT.compact_landing_zone(spark, zoned))
    assert {r.raw_file.split("/")[2]: (r.parse_ok, r.series_count) for r in status.collect()}["C6"] == (False, 0)
    write_tables(spark, zoned, rows)
    assert rows_of(LT.build_long_table(spark, zoned)) == rows_of(LT.build_long_table(spark, plain))
    period = (START + 2 * DAY + 600, START + 3 * DAY)
    assert rows_of(LT.long_table(spark, zoned, period)) == rows_of(LT.long_table(spark, plain, period))
    bad = spark.read.parquet(f"{zoned}/parsed_payloads.parquet_quarantine")
    assert {(r.payload_id, r.reason) for r in bad.collect()} == {(6, "invalid_json"), (7, "not_object")}


def test_files_outside_the_period_are_skipped(spark, scratch):
    root = write_tables(spark, scratch, landed())
    LT.compact_landing_zone(spark, root, f"{root}/parsed_payloads.parquet")
    kept = LT.parsed_payloads(spark, root, (START + 2 * DAY, START + 3 * DAY))
    assert [r.payload_id for r in kept.collect()] == [2]
    assert "PushedFilters: [IsNotNull(first_point_ts)" in kept._jdf.queryExecution().toString()
