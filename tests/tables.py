"""Write small landed tables (made up for the tests) to a scratch folder in the landed layout."""

from __future__ import annotations

import datetime as dt
import json

PAYLOADS = "payload_id bigint, raw_file string, landed_at timestamp, body string"
ENTITY_PAGES = "page_id bigint, entity_type string, page_no int, fetched_at timestamp, body string"
DATASOURCE_PAGES = "page_id bigint, fetched_at timestamp, body string"
REQUESTED = "entry_no int, iso2 string, name string, enabled boolean, optional boolean"
CACHE = "cache_key string, record string"
REQUEST_LOG = ("logged_at timestamp, method string, url string, params string, attempt int, status int, "
               "bytes bigint, duration_ms double, error string")

T0 = dt.datetime(2026, 1, 1)


def entity_page(entity_type: str, entities: list, related_to=None, page=0) -> str:
    return json.dumps({"type": "entities", "metadata": {},
                       "requestParameters": {"entityType": entity_type, "relatedTo": related_to, "page": page, "limit": 100},
                       "error": None, "data": entities})


def default_listing():
    countries = [{"code": "GH", "name": "Ghana", "type": "country", "subnames": [], "attrs": {"fqid": "geo.GH"}},
                 {"code": "C00", "name": "Zero", "type": "country", "subnames": [], "attrs": {}}]
    regions = [{"code": "9", "name": "Nine", "type": "region", "subnames": [],
                "attrs": {"country_code": "GH", "country_name": "Ghana", "fqid": "r.9", "ne_region_id": 9}}]
    return [
        (1, "country", 0, T0, entity_page("country", countries)),
        (2, "region", 0, T0, entity_page("region", regions, related_to="country/GH")),
    ]


def default_datasources():
    data = [{"datasource": "m", "name": "M", "units": "Percentage"},
            {"datasource": "query-vol", "name": "Q", "units": ""}]
    return [(1, T0, json.dumps({"type": "datasources", "error": None, "data": data}))]


def write_tables(spark, root: str, payloads, entity_pages=None, datasource_pages=None, requested=None,
                 cache=None, request_log=None) -> str:
    tables = {
        "payloads": (payloads, PAYLOADS),
        "entity_pages": (entity_pages if entity_pages is not None else default_listing(), ENTITY_PAGES),
        "datasource_pages": (datasource_pages if datasource_pages is not None else default_datasources(), DATASOURCE_PAGES),
        "requested_entities": (requested if requested is not None else [(1, "gh", None, None, None)], REQUESTED),
        "coverage_cache": (cache or [], CACHE),
        "request_log": (request_log or [], REQUEST_LOG),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
