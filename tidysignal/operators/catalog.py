"""Discovery: requested countries against the listing, their regions, and the catalog.

All inputs here are listings of entities and datasources: small dimensions, a
few thousand rows at most, joined with size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysignal.operators.joins import lookup_join
from tidysignal.sources import listings as L


def resolve_countries(
    requested: DataFrame, pages: DataFrame, limit: int | None = None, include_optional: bool = False
) -> DataFrame:
    """Enabled requested countries found in the country listing, one row per upper-cased code."""
    wanted = L.requested_countries(requested, include_optional).where("enabled").select(
        "iso2", F.col("name").alias("config_name")
    )
    countries = (
        L.parse_entity_listing(pages, keep_internal=True)
        .where(F.col("entity_type") == "country")
        .withColumn("iso2", F.upper(F.col("code")))
    )
    first = countries.groupBy("iso2").agg(
        F.min_by(F.struct("name", "attrs_json", "listing_order"), F.struct("listing_order", "code")).alias("r")
    )
    out = lookup_join(first, wanted, "iso2", "inner").select(
        F.col("iso2").alias("entity_id"),
        F.col("iso2").alias("entity_code"),
        "iso2",
        F.col("r.name").alias("entity_name"),
        "config_name",
        F.col("r.attrs_json").alias("attrs_json"),
    )
    if limit is not None:
        out = out.orderBy("entity_id").limit(max(0, int(limit)))
    return out


def missing_countries(requested: DataFrame, pages: DataFrame, include_optional: bool = False) -> DataFrame:
    """Enabled requested codes the country listing lacks; any row stops discovery."""
    wanted = L.requested_countries(requested, include_optional).where("enabled").select("iso2")
    listed = (
        L.parse_entity_listing(pages).where(F.col("entity_type") == "country").select(F.upper("code").alias("iso2"))
    )
    return wanted.join(listed, "iso2", "left_anti")


def check_no_missing_countries(missing: DataFrame) -> None:
    """Fail a discovery run that asks for codes the listing does not contain."""
    codes = sorted(r.iso2 for r in missing.collect())
    if codes:
        raise ValueError(f"Requested country codes not found in the entity listing: {codes}")


def region_parents(countries: DataFrame, pages: DataFrame) -> DataFrame:
    """Regions listed under a resolved country, with their parent country."""
    regions = (
        L.parse_entity_listing(pages, keep_internal=True)
        .where(F.col("entity_type") == "region")
        .withColumn("queried_country", F.regexp_extract("related_to", r"^country/(.*)$", 1))
    )
    ids = countries.select(F.col("entity_id").alias("queried_country"))
    joined = lookup_join(regions, ids, "queried_country", "inner")
    return joined.select(
        F.col("code").alias("entity_id"),
        "queried_country",
        F.col("name").alias("entity_name"),
        F.coalesce(F.nullif(F.col("attr_country_code"), F.lit("")), F.col("queried_country")).alias(
            "parent_country_id"
        ),
        F.col("attr_country_name").alias("parent_country_name"),
        "attrs_json",
        "listing_order",
    )


def region_counts(countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Regions per resolved country by parent id, zero included."""
    counts = regions.groupBy(F.col("parent_country_id").alias("country_id")).agg(F.count("*").alias("n_regions"))
    return (
        countries.select(F.col("entity_id").alias("country_id"), F.col("entity_name").alias("country_name"))
        .join(counts, "country_id", "left")
        .select("country_id", "country_name", F.coalesce("n_regions", F.lit(0)).cast("bigint").alias("n_regions"))
    )


def catalog_entities(countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Countries plus the regions whose parent is among them, in the catalog's entity shape, one row per entity.

    A region listed under several countries is taken from the first of them by id.
    """
    c = countries.select(
        F.lit("country").alias("level"),
        F.lit("country").alias("entity_type"),
        "entity_id",
        F.col("entity_id").alias("entity_code"),
        "entity_name",
        F.col("iso2"),
        F.lit(None).cast("string").alias("parent_country_id"),
        F.lit(None).cast("string").alias("parent_country_name"),
        "attrs_json",
    )
    parents = countries.select(F.col("entity_id").alias("parent_country_id"))
    held = lookup_join(regions, parents, "parent_country_id", "left_semi")
    columns = ["entity_name", "parent_country_id", "parent_country_name", "attrs_json"]
    first = F.min_by(F.struct(*columns), F.struct("queried_country", "listing_order")).alias("r")
    r = held.groupBy("entity_id").agg(first).select("entity_id", "r.*").select(
        F.lit("region").alias("level"),
        F.lit("region").alias("entity_type"),
        "entity_id",
        F.col("entity_id").alias("entity_code"),
        "entity_name",
        F.lit(None).cast("string").alias("iso2"),
        "parent_country_id",
        "parent_country_name",
        "attrs_json",
    )
    return c.unionByName(r)


def entity_metadata(countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Names and parents per (level, entity_id) for enrichment: first by queried country, then listing order."""
    c = countries.select(
        F.lit("country").alias("level"),
        "entity_id",
        F.struct(
            F.col("entity_name").alias("meta_entity_name"),
            F.lit(None).cast("string").alias("parent_country_id"),
            F.lit(None).cast("string").alias("parent_country_name"),
        ).alias("m"),
        F.struct(F.lit("").alias("q"), F.lit(None).cast("struct<fetched_at:timestamp,page_no:int,page_id:bigint,pos:int>").alias("o")).alias("ord"),
    )
    r = regions.select(
        F.lit("region").alias("level"),
        "entity_id",
        F.struct(
            F.col("entity_name").alias("meta_entity_name"),
            "parent_country_id",
            "parent_country_name",
        ).alias("m"),
        F.struct(F.col("queried_country").alias("q"), F.col("listing_order").alias("o")).alias("ord"),
    )
    both = c.unionByName(r)
    return both.groupBy("level", "entity_id").agg(F.min_by("m", "ord").alias("m")).select("level", "entity_id", "m.*")
