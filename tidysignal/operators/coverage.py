"""Coverage of landed data per entity and datasource, merged with the stored cache."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysignal.functions import text as T
from tidysignal.operators.joins import lookup_join
from tidysignal.sources import coverage_cache as CC

COVERAGE_KEY = ["entity_type", "entity_id", "metric"]


def _epoch(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp())


def infer_coverage(
    points: DataFrame, now: dt.datetime, recent_days: int = 30, floor_year: int = 2000
) -> DataFrame:
    """Earliest and latest time with data per (entity_type, entity_id, datasource), and a status.

    ``points`` holds entity_type, entity_id, datasource, ``t`` (epoch seconds) and
    has_data.  latest = last time with data in [now - recent_days, now]; without
    one the status is no_recent_data and both bounds are NULL.  Otherwise
    earliest = first time with data since Jan 1 of floor_year; status ok, or
    latest_only without such a point.  One aggregate, combined map-side.
    """
    now_s = _epoch(now)
    recent_from = now_s - recent_days * 86_400
    floor_s = _epoch(dt.datetime(floor_year, 1, 1, tzinfo=dt.timezone.utc))
    t = F.col("t")
    agg = (
        points.where("has_data")
        .groupBy("entity_type", "entity_id", F.col("datasource").alias("metric"))
        .agg(
            F.max(F.when((t >= recent_from) & (t <= now_s), t)).alias("latest_ts"),
            F.min(F.when(t >= floor_s, t)).alias("earliest_any"),
        )
    )
    status = (
        F.when(F.col("latest_ts").isNull(), F.lit("no_recent_data"))
        .when(F.col("earliest_any").isNull(), F.lit("latest_only"))
        .otherwise(F.lit("ok"))
    )
    return agg.select(
        *COVERAGE_KEY,
        F.when(F.col("latest_ts").isNotNull(), F.col("earliest_any")).cast("bigint").alias("earliest_ts"),
        F.col("latest_ts").cast("bigint"),
        status.alias("status"),
    )


def merge_coverage(
    keys: DataFrame, cache: DataFrame, inferred: DataFrame, now: dt.datetime, refresh: bool = False
) -> DataFrame:
    """Coverage for every (entity_type, entity_id, metric) key: cached record, else fresh inference.

    Keys absent from the landed points get status no_recent_data with NULL bounds.
    Carries method and check time (text and timestamp) for the catalog.
    """
    cached = CC.read_coverage_cache(cache).select(
        "entity_type",
        F.col("code").alias("entity_id"),
        "metric",
        F.col("earliest_ts").alias("c_min"),
        F.col("latest_ts").alias("c_max"),
        F.col("status").alias("c_status"),
        F.col("method").alias("c_method"),
        F.col("checked_at_utc").alias("c_checked"),
        F.lit(True).alias("c_hit"),
    )
    probe = inferred.select(
        *COVERAGE_KEY,
        F.col("earliest_ts").alias("p_min"),
        F.col("latest_ts").alias("p_max"),
        F.col("status").alias("p_status"),
    )
    joined = lookup_join(lookup_join(keys.select(*COVERAGE_KEY), cached, COVERAGE_KEY), probe, COVERAGE_KEY)
    use_cache = F.lit(not refresh) & F.coalesce(F.col("c_hit"), F.lit(False))
    now_text = now.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ") if now.tzinfo else now.strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )
    checked_text = F.when(use_cache, F.col("c_checked")).otherwise(F.lit(now_text))
    checked_ts, _ = T.parse_dateish(checked_text)
    return joined.select(
        *COVERAGE_KEY,
        F.when(use_cache, F.col("c_min")).otherwise(F.col("p_min")).alias("coverage_min_ts"),
        F.when(use_cache, F.col("c_max")).otherwise(F.col("p_max")).alias("coverage_max_ts"),
        F.when(use_cache, F.col("c_status"))
        .otherwise(F.coalesce(F.col("p_status"), F.lit("no_recent_data")))
        .alias("coverage_status"),
        F.when(use_cache, F.col("c_method")).otherwise(F.lit("landed_points")).alias("coverage_method"),
        checked_text.alias("checked_at_text"),
        checked_ts.alias("coverage_checked_at_utc"),
        F.when(use_cache, F.lit("cache")).otherwise(F.lit("probe")).alias("coverage_source"),
    )


def updated_cache(merged: DataFrame, old_cache: DataFrame) -> DataFrame:
    """New cache contents: every probed key plus all old object records not probed again."""
    probed = CC.cache_records(merged.where(F.col("coverage_source") == "probe"))
    old = old_cache.where(F.try_variant_get(F.try_parse_json("record"), "$", "map<string,variant>").isNotNull())
    kept = old.join(probed.select("cache_key"), "cache_key", "left_anti")
    return probed.unionByName(kept.select("cache_key", "record"))


def status_counts(catalog: DataFrame) -> DataFrame:
    """Catalog rows per coverage status; a NULL status shows as the text null."""
    return catalog.groupBy(F.coalesce(F.col("coverage_status"), F.lit("null")).alias("coverage_status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )


def epoch_ts(c: Column) -> Column:
    return F.timestamp_seconds(c)
