"""Enrichment of series with entity names, parent countries and units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysignal.operators.joins import lookup_join


def enrich_series(series: DataFrame, metadata: DataFrame) -> DataFrame:
    """Attach listing names and parents to series rows keyed by (level, entity_id).

    The payload's own entity name wins; the listing fills it when NULL.  Parents
    come only from the listing.  Joining series (not points) keeps the probe side
    small: one row per series object rather than per point.
    """
    joined = lookup_join(series, metadata, ["level", "entity_id"], "left")
    return joined.withColumn(
        "entity_name", F.coalesce(F.col("payload_entity_name"), F.col("meta_entity_name"))
    ).drop("meta_entity_name")


def unit_lookup(datasources: DataFrame) -> DataFrame:
    """Unit per listed datasource name, the key that metric names are looked up by."""
    return datasources.select(F.col("datasource").alias("unit_key"), F.col("units").alias("unit_value"))


def attach_units(rows: DataFrame, datasources: DataFrame) -> DataFrame:
    """unit = unit listed for the metric when neither NULL nor empty, else the datasource's unit."""
    units = unit_lookup(datasources)
    by_metric = units.select(F.col("unit_key").alias("metric"), F.col("unit_value").alias("metric_unit"))
    by_source = units.select(F.col("unit_key").alias("datasource"), F.col("unit_value").alias("source_unit"))
    joined = lookup_join(lookup_join(rows, by_metric, "metric", "left"), by_source, "datasource", "left")
    return joined.withColumn(
        "unit", F.coalesce(F.nullif(F.col("metric_unit"), F.lit("")), F.col("source_unit"))
    ).drop("metric_unit", "source_unit")


def resolve_units(rows: DataFrame, datasources: DataFrame) -> DataFrame:
    """Unit of each distinct (metric, datasource) of the point rows."""
    pairs = rows.select("metric", "datasource").distinct()
    return attach_units(pairs, datasources).select("metric", "datasource", "unit")
