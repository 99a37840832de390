"""Landed listings: requested countries, entity listing pages and datasource listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysignal.functions import text as T
from tidysignal.functions import variant as V


def requested_countries(requested: DataFrame, include_optional: bool = False) -> DataFrame:
    """Normalized configured country list: one row per iso2, the later entry winning.

    iso2 is upper-cased and stripped, rows without one are skipped; the name
    defaults to the code; ``enabled`` defaults to true and ``optional`` to false;
    an optional code is enabled only when the run asks for optional codes.
    """
    iso2 = F.upper(T.strip_blanks(F.col("iso2")))
    optional = F.coalesce(F.col("optional"), F.lit(False))
    enabled = F.when(optional, F.lit(bool(include_optional))).otherwise(F.coalesce(F.col("enabled"), F.lit(True)))
    rows = requested.select(
        "entry_no",
        iso2.alias("iso2"),
        F.coalesce(F.nullif(F.col("name"), F.lit("")), iso2).alias("name"),
        enabled.alias("enabled"),
        optional.alias("optional"),
    ).where(F.col("iso2").isNotNull() & (F.col("iso2") != ""))
    latest = F.max_by(F.struct("name", "enabled", "optional"), F.col("entry_no"))
    return rows.groupBy("iso2").agg(latest.alias("r")).select("iso2", "r.name", "r.enabled", "r.optional")


# Requested-country normalisation stated in SQL over the landed table, used as a test oracle.
REQUESTED_COUNTRIES_SQL = """
WITH norm AS (
  SELECT entry_no,
         upper(trim(iso2)) AS iso2,
         coalesce(nullif(name, ''), upper(trim(iso2))) AS name,
         CASE WHEN coalesce(optional, false) THEN false ELSE coalesce(enabled, true) END AS enabled,
         coalesce(optional, false) AS optional
  FROM requested_entities
  WHERE iso2 IS NOT NULL AND upper(trim(iso2)) <> ''
)
SELECT iso2, name, enabled, optional
FROM (SELECT *, row_number() OVER (PARTITION BY iso2 ORDER BY entry_no DESC) AS rn FROM norm)
WHERE rn = 1
"""


def _json_string(k: Column) -> Column:
    """A text as a JSON string literal (quotes and backslashes escaped)."""
    escaped = F.regexp_replace(F.regexp_replace(k, r"\\", r"\\\\"), '"', r'\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))


# Texts and other tokens since the last separator, then the next ',' or ':' of compact JSON.
UP_TO_SEPARATOR = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^",:]++)*+)([,:])'


def _spaced(json: Column) -> Column:
    """Compact JSON with a blank after each separator."""
    return F.regexp_replace(json, UP_TO_SEPARATOR, "$1$2 ")


def attrs_json(attrs: Column) -> Column:
    """Attributes as key-sorted JSON with ', ' and ': ' separators, ASCII only; {} when not an object."""
    obj = V.as_object(attrs)
    members = F.transform(
        F.map_entries(obj),
        lambda e: F.concat(_json_string(e["key"]), F.lit(": "), F.coalesce(_spaced(F.to_json(e["value"])), F.lit("null"))),
    )
    text = F.concat(F.lit("{"), F.array_join(members, ", "), F.lit("}"))
    return F.when(obj.isNull(), F.lit("{}")).otherwise(T.escape_non_ascii(text))


def entity_listing_rows(pages: DataFrame) -> DataFrame:
    """Every entity object of every listing page whose data is a list, with its listing order."""
    doc = F.try_parse_json(F.col("body"))
    items = V.as_array(V.member(doc, "data"))
    parsed = pages.select(
        "page_id",
        "entity_type",
        "page_no",
        "fetched_at",
        F.try_variant_get(doc, "$.requestParameters.relatedTo", "string").alias("related_to"),
        items.alias("items"),
    )
    rows = parsed.where(F.col("items").isNotNull()).select(
        "*", F.posexplode("items").alias("pos", "e")
    ).drop("items")
    rows = rows.where(V.kind(F.col("e")) == "object")
    attrs = V.member(F.col("e"), "attrs")
    return rows.select(
        "entity_type",
        F.try_variant_get("e", "$.code", "string").alias("code"),
        "related_to",
        F.try_variant_get("e", "$.name", "string").alias("name"),
        attrs_json(attrs).alias("attrs_json"),
        F.try_variant_get(attrs, "$.country_code", "string").alias("attr_country_code"),
        F.try_variant_get(attrs, "$.country_name", "string").alias("attr_country_name"),
        F.struct("fetched_at", "page_no", "page_id", "pos").alias("listing_order"),
    )


def parse_entity_listing(pages: DataFrame, keep_internal: bool = False) -> DataFrame:
    """One row per (entity_type, code, related_to): the first listing of it wins."""
    rows = entity_listing_rows(pages)
    keys = ["entity_type", "code", "related_to"]
    payload = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.min_by(F.struct(*payload), F.col("listing_order")).alias("r"))
    out = best.select(*keys, "r.*")
    if keep_internal:
        return out
    return out.select("entity_type", "code", "related_to", "name", "attrs_json")


def rejected_listing_pages(pages: DataFrame) -> DataFrame:
    """Listing pages whose data is not a list; they contribute no entities."""
    doc = F.try_parse_json(F.col("body"))
    is_list = V.as_array(V.member(doc, "data")).isNotNull()
    return pages.where(~F.coalesce(is_list, F.lit(False))).select(
        "page_id",
        "entity_type",
        "page_no",
        F.when(doc.isNull(), "invalid_json").otherwise("data_not_a_list").alias("reason"),
    )


def parse_datasource_listing(pages: DataFrame) -> DataFrame:
    """Datasources of the latest listing: one row per datasource (first in list order), sorted."""
    latest = pages.select(F.max_by(F.col("body"), F.struct("fetched_at", "page_id")).alias("body"))
    items = V.as_array(V.member(F.try_parse_json(F.col("body")), "data"))
    rows = latest.select(F.posexplode(items).alias("pos", "e")).where(V.kind(F.col("e")) == "object")
    rows = rows.select(
        "pos",
        F.coalesce(F.try_variant_get("e", "$.datasource", "string"), F.lit("")).alias("datasource"),
        F.try_variant_get("e", "$.name", "string").alias("name"),
        F.try_variant_get("e", "$.units", "string").alias("units"),
    )
    first = rows.groupBy("datasource").agg(F.min_by(F.struct("name", "units"), F.col("pos")).alias("r"))
    return first.select("datasource", "r.name", "r.units").orderBy("datasource")


# The datasource dimension stated in SQL over the landed listing pages, used as a test oracle.
PARSE_DATASOURCE_LISTING_SQL = """
WITH latest AS (
  SELECT body FROM datasource_pages ORDER BY fetched_at DESC, page_id DESC LIMIT 1
),
items AS (
  SELECT i, json_extract(body, '$.data[' || i || ']') AS e
  FROM latest, range(CAST(json_array_length(body, '$.data') AS BIGINT)) AS r(i)
),
objects AS (
  SELECT i,
         coalesce(json_extract_string(e, '$.datasource'), '') AS datasource,
         json_extract_string(e, '$.name') AS name,
         json_extract_string(e, '$.units') AS units
  FROM items
  WHERE json_type(e) = 'OBJECT'
)
SELECT datasource, name, units
FROM (SELECT *, row_number() OVER (PARTITION BY datasource ORDER BY i) AS rn FROM objects)
WHERE rn = 1
ORDER BY datasource
"""
