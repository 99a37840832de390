"""Catalog jobs: coverage of landed data, the coverage cache and the entity x datasource catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.functions import variant as V
from tidysignal.operators import catalog as C
from tidysignal.operators import coverage as CV
from tidysignal.operators import series as S
from tidysignal.operators.joins import dimension_product
from tidysignal.plans.discovery import discovered_entities, parse_datasource_listing
from tidysignal.plans.long_table import parsed_payloads
from tidysignal.session import materialize
from tidysignal.sources.tables import read_table


def as_of(spark: SparkSession, root: str) -> dt.datetime:
    """Run time of a job over landed data: the latest landing time (one scalar)."""
    latest = read_table(spark, root, "payloads").agg(F.unix_micros(F.max(F.col("landed_at").cast("timestamp")))).first()[0]
    if latest is None:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)


def coverage_points(spark: SparkSession, root: str) -> DataFrame:
    """Every landed point with its epoch time and has-data flag (no value expansion needed)."""
    pts = S.explode_points(S.series_with_headers(parsed_payloads(spark, root)))
    return pts.select(
        "entity_type",
        "entity_id",
        "datasource",
        (F.col("from_ts") + F.col("point_pos").cast("bigint") * F.col("step_seconds")).alias("t"),
        V.has_data(F.col("point")).alias("has_data"),
    )


def infer_coverage(
    spark: SparkSession, root: str, now: dt.datetime | None = None, recent_days: int = 30, floor_year: int = 2000
) -> DataFrame:
    """Coverage per entity and datasource inferred from the landed points."""
    now = now or as_of(spark, root)
    return materialize(CV.infer_coverage(coverage_points(spark, root), now, recent_days, floor_year))


def catalog_entities(spark: SparkSession, root: str, limit: int | None = None, include_optional: bool = False):
    countries, regions = discovered_entities(spark, root, limit=limit, include_optional=include_optional)
    return C.catalog_entities(countries, regions)


def catalog_product(spark: SparkSession, root: str, limit: int | None = None, include_optional: bool = False) -> DataFrame:
    """Catalog entities paired with every listed datasource."""
    ds = parse_datasource_listing(spark, root).select(
        F.col("datasource").alias("metric"), F.col("name").alias("metric_name"), F.col("units").alias("unit")
    )
    return materialize(dimension_product(catalog_entities(spark, root, limit, include_optional), ds))


def merged_coverage(
    spark: SparkSession, root: str, now: dt.datetime | None = None, refresh: bool = False, keys: DataFrame | None = None
) -> DataFrame:
    """Coverage of ``keys``, by default those of the whole catalog."""
    now = now or as_of(spark, root)
    keys = catalog_product(spark, root) if keys is None else keys
    inferred = infer_coverage(spark, root, now)
    return CV.merge_coverage(keys, read_table(spark, root, "coverage_cache"), inferred, now, refresh)


def merge_coverage_cache(spark: SparkSession, root: str, now: dt.datetime | None = None, refresh: bool = False) -> DataFrame:
    """Coverage of every catalog key: cached record when present, fresh inference otherwise."""
    return merged_coverage(spark, root, now, refresh).select(
        *CV.COVERAGE_KEY, "coverage_min_ts", "coverage_max_ts", "coverage_status", "coverage_source"
    )


def updated_coverage_cache(spark: SparkSession, root: str, now: dt.datetime | None = None, refresh: bool = False) -> DataFrame:
    """The cache to store after a discovery run."""
    return CV.updated_cache(merged_coverage(spark, root, now, refresh), read_table(spark, root, "coverage_cache"))


CATALOG_COLUMNS = [
    "level", "entity_type", "entity_id", "entity_code", "entity_name", "iso2", "parent_country_id", "parent_country_name",
    "attrs_json", "metric", "metric_name", "unit",
]
COVERAGE_TYPES = {
    "coverage_min_ts": "bigint", "coverage_max_ts": "bigint", "coverage_min_utc": "timestamp", "coverage_max_utc": "timestamp",
    "coverage_status": "string", "coverage_method": "string", "coverage_checked_at_utc": "timestamp", "coverage_source": "string",
}


def _with_coverage(product: DataFrame, coverage: DataFrame) -> DataFrame:
    joined = product.join(coverage, CV.COVERAGE_KEY, "left")
    joined = joined.withColumn("coverage_min_utc", F.timestamp_seconds("coverage_min_ts"))
    joined = joined.withColumn("coverage_max_utc", F.timestamp_seconds("coverage_max_ts"))
    return joined.select(*CATALOG_COLUMNS, *COVERAGE_TYPES)


def build_entity_catalog(
    spark: SparkSession,
    root: str,
    now: dt.datetime | None = None,
    refresh: bool = False,
    limit: int | None = None,
    include_optional: bool = False,
) -> DataFrame:
    """Requested countries and their regions x all datasources, with names, parents, units and coverage."""
    now = now or as_of(spark, root)
    product = catalog_product(spark, root, limit, include_optional)
    return materialize(_with_coverage(product, merged_coverage(spark, root, now, refresh, product)))


def chosen_catalog(
    spark: SparkSession, root: str, include_optional: bool, regions: bool, coverage: bool, metrics: list[str] | None
) -> tuple[DataFrame, DataFrame | None]:
    """The catalog of the chosen levels and metrics, and the coverage cache to store after it (None without coverage)."""
    product = catalog_product(spark, root, include_optional=include_optional)
    product = product if regions else product.where(F.col("level") == "country")
    product = product if metrics is None else product.where(F.col("metric").isin(metrics))
    if not coverage:
        return product.select(*CATALOG_COLUMNS, *[F.lit(None).cast(kind).alias(c) for c, kind in COVERAGE_TYPES.items()]), None
    found = materialize(merged_coverage(spark, root, as_of(spark, root), False, product))
    return _with_coverage(product, found), CV.updated_cache(found, read_table(spark, root, "coverage_cache"))


def coverage_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows per coverage status."""
    return CV.status_counts(build_entity_catalog(spark, root))
