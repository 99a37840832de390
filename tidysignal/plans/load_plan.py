"""Load planning jobs: targets, checkpoint, periods, windows, landing paths and the dry-run plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidysignal.operators import windows as W
from tidysignal.plans.catalog_job import as_of, build_entity_catalog
from tidysignal.plans.long_table import series_headers
from tidysignal.session import materialize
from tidysignal.sources.tables import read_table

DEFAULT_START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
DAY = W.DAY


def select_targets(
    spark: SparkSession, root: str, level: str = "both", metrics=None, limit_entities: int | None = None
) -> DataFrame:
    """Catalog entity-datasource pairs to load."""
    return W.select_targets(build_entity_catalog(spark, root), level, metrics, limit_entities)


def last_processed(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint for incremental loads: latest loaded time per level, entity and datasource."""
    return W.last_processed(series_headers(spark, root))


def resolve_window_bounds(
    spark: SparkSession,
    root: str,
    start: dt.datetime | None = DEFAULT_START,
    end: dt.datetime | None = None,
    incremental: bool = False,
    level: str = "both",
    metrics: list[str] | None = None,
    limit_entities: int | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Period to load per target, from parameters, checkpoint and coverage; ``targets`` are selected unless given."""
    end = end or as_of(spark, root)
    last = materialize(last_processed(spark, root)) if incremental else None
    if targets is None:
        targets = select_targets(spark, root, level, metrics, limit_entities)
    return W.resolve_bounds(targets, last, start, end, incremental)


def tile_months(spark: SparkSession, root: str, incremental: bool = False) -> DataFrame:
    return materialize(W.tile_months(resolve_window_bounds(spark, root, incremental=incremental)))


def tile_weeks(spark: SparkSession, root: str) -> DataFrame:
    return W.tile_fixed(tile_months(spark, root), 7 * DAY)


def tile_days(spark: SparkSession, root: str) -> DataFrame:
    return W.tile_fixed(tile_months(spark, root), DAY)


def landing_paths(spark: SparkSession, root: str) -> DataFrame:
    return W.landing_paths(tile_months(spark, root))


def pending_windows(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    return W.pending_windows(landing_paths(spark, root), read_table(spark, root, "payloads"), overwrite)


def adaptive_tiles(spark: SparkSession, root: str, max_response_bytes: int = 5_000_000) -> DataFrame:
    return W.adaptive_tiles(tile_months(spark, root), read_table(spark, root, "request_log"), max_response_bytes)


def plan_load_windows(
    spark: SparkSession,
    root: str,
    start: dt.datetime | None = DEFAULT_START,
    end: dt.datetime | None = None,
    level: str = "both",
    metrics: list[str] | None = None,
    limit_entities: int | None = None,
    grain: str = "month",
    incremental: bool = True,
    overwrite: bool = False,
    max_response_bytes: int = 5_000_000,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Dry-run load plan: every attempted window with its grain and status.

    ``grain`` (month, week or day) is the length of the first windows tried; an
    incremental plan starts each target behind its last loaded point.
    ``targets`` are selected by ``level``, ``metrics`` and ``limit_entities`` unless given.
    """
    bounds = materialize(resolve_window_bounds(spark, root, start, end, incremental, level, metrics, limit_entities, targets))
    payloads, request_log = read_table(spark, root, "payloads"), read_table(spark, root, "request_log")
    return W.plan_windows(bounds, payloads, request_log, overwrite, max_response_bytes, grain)


def load_counters(spark: SparkSession, root: str, dry_run: bool = True) -> DataFrame:
    """The six counters of a load run over the plan."""
    targets = materialize(select_targets(spark, root))  # once: it reads every payload
    return W.load_counters(targets, plan_load_windows(spark, root, targets=targets), dry_run)
