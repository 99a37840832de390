"""Discovery jobs: requested countries, the entity listing and their regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.functions import text as T
from tidysignal.operators import catalog as C
from tidysignal.sources import coverage_cache as CC
from tidysignal.sources import listings as L
from tidysignal.sources.tables import read_table


def requested_countries(spark: SparkSession, root: str, include_optional: bool = False) -> DataFrame:
    """Normalized configured country list."""
    return L.requested_countries(read_table(spark, root, "requested_entities"), include_optional)


def parse_entity_listing(spark: SparkSession, root: str) -> DataFrame:
    """Entities of the landed listing pages, one row per (entity_type, code, related_to)."""
    return L.parse_entity_listing(read_table(spark, root, "entity_pages"))


def rejected_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages whose data is not a list."""
    return L.rejected_listing_pages(read_table(spark, root, "entity_pages"))


def parse_datasource_listing(spark: SparkSession, root: str) -> DataFrame:
    """Datasource dimension from the latest datasource listing."""
    return L.parse_datasource_listing(read_table(spark, root, "datasource_pages"))


def resolve_countries(
    spark: SparkSession, root: str, limit: int | None = None, include_optional: bool = False
) -> DataFrame:
    """Requested, enabled countries matched to the country listing."""
    return C.resolve_countries(
        read_table(spark, root, "requested_entities"),
        read_table(spark, root, "entity_pages"),
        limit=limit,
        include_optional=include_optional,
    )


def missing_countries(spark: SparkSession, root: str, include_optional: bool = False) -> DataFrame:
    """Enabled requested codes missing from the country listing."""
    return C.missing_countries(
        read_table(spark, root, "requested_entities"), read_table(spark, root, "entity_pages"), include_optional
    )


def check_requested_countries(spark: SparkSession, root: str, include_optional: bool = False) -> None:
    """Stop with the list of requested codes that the listing lacks, if there are any."""
    C.check_no_missing_countries(missing_countries(spark, root, include_optional))


def discovered_entities(
    spark: SparkSession, root: str, limit: int | None = None, include_optional: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(countries, regions) of a discovery run."""
    pages = read_table(spark, root, "entity_pages")
    countries = C.resolve_countries(
        read_table(spark, root, "requested_entities"), pages, limit=limit, include_optional=include_optional
    )
    return countries, C.region_parents(countries, pages)


def region_parents(spark: SparkSession, root: str) -> DataFrame:
    """Regions of the resolved countries with their parent country."""
    _, regions = discovered_entities(spark, root)
    return regions.drop("listing_order")


def region_counts(spark: SparkSession, root: str) -> DataFrame:
    """Regions per resolved country, zero included."""
    countries, regions = discovered_entities(spark, root)
    return C.region_counts(countries, regions)


def entity_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Names and parents per (level, entity_id) used to enrich points."""
    countries, regions = discovered_entities(spark, root)
    return C.entity_metadata(countries, regions)


def read_coverage_cache(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of the stored coverage cache."""
    return CC.read_coverage_cache(read_table(spark, root, "coverage_cache"))


def parse_checked_times(spark: SparkSession, root: str) -> DataFrame:
    """Check times of the cached coverage records as UTC timestamps, with a parse-error flag."""
    return CC.parse_checked_times(read_table(spark, root, "coverage_cache"))


def sanitize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Path-safe label of every distinct entity name in the listing pages."""
    names = L.entity_listing_rows(read_table(spark, root, "entity_pages")).select("name")
    distinct = names.where(F.col("name").isNotNull()).distinct()
    return distinct.select("name", T.sanitize(F.col("name")).alias("label"))
