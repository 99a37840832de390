"""The stored coverage cache: one JSON record per ``<entity_type>|<code>|<metric>`` key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysignal.functions import text as T
from tidysignal.functions import variant as V


def _records(cache: DataFrame) -> DataFrame:
    doc = F.try_parse_json(F.col("record"))
    return cache.select("cache_key", doc.alias("doc")).where(V.as_object(F.col("doc")).isNotNull())


def read_coverage_cache(cache: DataFrame) -> DataFrame:
    """Typed records of the cache; records that are not JSON objects are dropped."""
    parts = F.split(F.col("cache_key"), r"\|", 3)
    return _records(cache).select(
        parts[0].alias("entity_type"),
        F.try_element_at(parts, F.lit(2)).alias("code"),
        F.try_element_at(parts, F.lit(3)).alias("metric"),
        F.try_variant_get("doc", "$.earliest_ts", "bigint").alias("earliest_ts"),
        F.try_variant_get("doc", "$.latest_ts", "bigint").alias("latest_ts"),
        F.try_variant_get("doc", "$.status", "string").alias("status"),
        F.try_variant_get("doc", "$.method", "string").alias("method"),
        F.try_variant_get("doc", "$.checked_at_utc", "string").alias("checked_at_utc"),
    )


def parse_checked_times(cache: DataFrame) -> DataFrame:
    """Check time of every object record parsed by the date-ish rule, with a parse-error flag."""
    rec = _records(cache).select("cache_key", F.try_variant_get("doc", "$.checked_at_utc", "string").alias("checked_text"))
    ts, err = T.parse_dateish(F.col("checked_text"))
    return rec.select("cache_key", "checked_text", ts.alias("checked_at_utc"), err.alias("parse_error"))


# Cache reading stated in SQL over the landed table, used as a test oracle.
READ_COVERAGE_CACHE_SQL = """
SELECT split_part(cache_key, '|', 1) AS entity_type,
       split_part(cache_key, '|', 2) AS code,
       split_part(cache_key, '|', 3) AS metric,
       TRY_CAST(json_extract(record, '$.earliest_ts') AS BIGINT) AS earliest_ts,
       TRY_CAST(json_extract(record, '$.latest_ts') AS BIGINT) AS latest_ts,
       json_extract_string(record, '$.status') AS status,
       json_extract_string(record, '$.method') AS method,
       json_extract_string(record, '$.checked_at_utc') AS checked_at_utc
FROM coverage_cache
WHERE json_valid(record) AND json_type(record) = 'OBJECT'
"""


def cache_records(coverage: DataFrame) -> DataFrame:
    """Coverage rows as cache rows: (cache_key, record JSON text)."""
    record = F.to_json(
        F.struct(
            F.col("coverage_min_ts").alias("earliest_ts"),
            F.col("coverage_max_ts").alias("latest_ts"),
            F.col("coverage_status").alias("status"),
            F.col("coverage_method").alias("method"),
            F.col("checked_at_text").alias("checked_at_utc"),
        ),
        {"ignoreNullFields": "false"},
    )
    return coverage.select(
        F.concat_ws("|", "entity_type", "entity_id", "metric").alias("cache_key"), record.alias("record")
    )


def write_coverage_cache(cache: DataFrame, path: str) -> None:
    cache.write.mode("overwrite").parquet(path)
