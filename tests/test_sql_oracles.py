"""Jobs whose result plain SQL can state, checked against DuckDB over the same landed tables."""

from __future__ import annotations

import duckdb
import pytest

from tidysignal.plans import discovery, long_table
from tidysignal.sources import coverage_cache, listings

TABLES = ["payloads", "entity_pages", "datasource_pages", "requested_entities", "coverage_cache", "request_log"]

CASES = [
    ("requested_countries", discovery.requested_countries, listings.REQUESTED_COUNTRIES_SQL),
    ("read_coverage_cache", discovery.read_coverage_cache, coverage_cache.READ_COVERAGE_CACHE_SQL),
    ("scan_payload_files", long_table.scan_payload_files, long_table.SCAN_PAYLOAD_FILES_SQL),
    ("parse_datasource_listing", discovery.parse_datasource_listing, listings.PARSE_DATASOURCE_LISTING_SQL),
]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    cols, expected = duck(root, sql)
    got = job(spark, root)
    assert got.columns == cols
    got_rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert got_rows == sorted(expected, key=repr)
