"""From landed payload files to the de-duplicated, enriched long table of signal points.

Stages (all narrow until the key de-duplication):

1. read payload rows, keep ``.json`` files, parse bodies to VARIANT;
2. find series objects at any depth, type their headers;
3. attach listing names and parents per series (size-checked broadcast);
4. explode points, expand each point into (metric, value, variant) rows;
5. attach units (size-checked broadcast of the datasource listing);
6. one aggregation on the point key picks the winner and counts competitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.operators import dedupe as D
from tidysignal.operators import enrich as E
from tidysignal.operators import expand as X
from tidysignal.operators import series as S
from tidysignal.plans.discovery import entity_metadata, parse_datasource_listing
from tidysignal.session import state_folder
from tidysignal.sources import landing_zone as LZ
from tidysignal.sources import payloads as P
from tidysignal.sources.tables import read_table


# Half a stored megabyte of payloads holds some 250,000 points, which a task can sort in memory.
PART_BYTES = 1 << 19


def parsed_payloads(spark: SparkSession, root: str, period: tuple[int, int] | None = None) -> DataFrame:
    return LZ.landed_documents(spark, root, period)


def scan_payload_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that count as payloads, with their window from the file name."""
    return P.scan_payload_files(P.read_payload_table(spark, root))


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payload files that cannot be read as JSON objects, with the reason."""
    return P.quarantine_bad_payloads(P.read_payload_table(spark, root))


def compact_landing_zone(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the parsed landing zone; returns window, parse status and number of series per payload file.

    Written to ``<root>/parsed_payloads.parquet``, jobs over payloads read it
    from then on.  By default it goes to a new folder of the run.
    """
    zone = LZ.write_zone(P.read_payload_table(spark, root), out or f"{state_folder(spark, 'landing-zone')}/{LZ.ZONE}.parquet")
    n_series = F.when(F.col("is_object"), F.size("all_series")).otherwise(F.lit(0))
    return zone.select(
        "raw_file",
        "landed_at",
        "raw_window_start_ts",
        "raw_window_end_ts",
        "parse_ok",
        n_series.cast("bigint").alias("series_count"),
    )


def find_series_objects(spark: SparkSession, root: str) -> DataFrame:
    return S.find_series_objects(parsed_payloads(spark, root))


def series_headers(spark: SparkSession, root: str) -> DataFrame:
    return S.series_headers(parsed_payloads(spark, root))


def expand_time_index(spark: SparkSession, root: str) -> DataFrame:
    return S.expand_time_index(parsed_payloads(spark, root))


def point_has_data(spark: SparkSession, root: str) -> DataFrame:
    return S.point_has_data(parsed_payloads(spark, root))


def payload_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    return S.payload_time_bounds(parsed_payloads(spark, root))


def expanded_points(spark: SparkSession, root: str) -> DataFrame:
    """Point rows before enrichment: one row per (series, point, item, measure)."""
    series = S.series_with_headers(parsed_payloads(spark, root))
    return X.expand_points(S.explode_points(series))


_POINT_ID = ["payload_id", "series_pos", "point_pos"]
_ROW_VALUE = ["metric", "value", "series_variant", "source_fields_json"]


def expand_scalar_points(spark: SparkSession, root: str) -> DataFrame:
    """Rows of points that are null, numbers, empty lists or other scalars."""
    rows = expanded_points(spark, root)
    return rows.where(F.col("point_shape") == "scalar").select(*_POINT_ID, *_ROW_VALUE)


def expand_list_points(spark: SparkSession, root: str) -> DataFrame:
    """Rows of non-empty list points, per item and measure."""
    rows = expanded_points(spark, root)
    return rows.where(F.col("point_shape") == "list").select(*_POINT_ID, "item_pos", "key_pos", *_ROW_VALUE)


def expand_agg_values(spark: SparkSession, root: str) -> DataFrame:
    """Rows of object points or items whose agg_values member is an object."""
    rows = expanded_points(spark, root)
    return rows.where(F.col("item_kind") == "agg_values").select(*_POINT_ID, "item_pos", *_ROW_VALUE)


def expand_keyed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Rows of object points or items without an agg_values object."""
    rows = expanded_points(spark, root)
    return rows.where(F.col("item_kind") == "keyed_object").select(*_POINT_ID, "item_pos", *_ROW_VALUE)


def variant_labels(spark: SparkSession, root: str) -> DataFrame:
    """Series variant label per distinct (dimension set, item index) of object rows."""
    rows = expanded_points(spark, root).where(F.col("item_kind") != "scalar")
    return rows.select(
        F.col("source_fields_json").alias("dimensions_json"), "item_pos", "series_variant"
    ).distinct()


def dimension_json(spark: SparkSession, root: str) -> DataFrame:
    """Canonical JSON text of every distinct dimension set of object rows."""
    rows = expanded_points(spark, root).where(F.col("item_kind") != "scalar")
    return rows.select(F.col("source_fields_json").alias("dimensions_json")).distinct()


def point_rows(
    spark: SparkSession, root: str, window: tuple | None = None, payloads: DataFrame | None = None, by_month: bool = False
) -> DataFrame:
    """Enriched point rows before de-duplication, with position and repeat-risk columns.

    ``window`` = (start_epoch, end_epoch) keeps only points in [start, end): whole
    series outside it are dropped before their points are exploded, and points
    outside it before they are expanded.  ``payloads`` replaces the landed table
    (for incremental batches).  ``by_month`` adds the column ``month`` and has the
    points of one entity and month in one partition (see ``series.deal_by_month``).
    """
    source = P.parsed_payloads(payloads) if payloads is not None else parsed_payloads(spark, root, window)
    series = S.series_with_headers(source)
    if window is not None:
        lo, hi = window
        last = F.col("from_ts") + (F.coalesce(F.size("values"), F.lit(0)) - 1) * F.col("step_seconds")
        series = series.where((F.col("from_ts") < hi) & (last >= lo))
    series = E.enrich_series(series, entity_metadata(spark, root))
    if by_month:
        series = S.deal_by_month(series, expansion_parts(spark, root))
    points = S.explode_points(series)
    if window is not None:
        t = F.unix_timestamp("timestamp_utc")
        points = points.where((t >= lo) & (t < hi))
    rows = X.expand_points(points)
    rows = E.attach_units(rows, parse_datasource_listing(spark, root))
    return rows.withColumn("repeat_risk", F.col("series_repeats") | F.col("point_repeats")).select(
        "payload_id", "landed_at", *D.ORDINAL, *D.LONG_COLUMNS, "repeat_risk", *[S.MONTH] * by_month
    )


def expansion_parts(spark: SparkSession, root: str) -> int:
    """Number of partitions in which the points of the landed payloads fit in memory: one for every PART_BYTES stored."""
    files = read_table(spark, root, "payloads").select("_metadata.file_path", "_metadata.file_size").distinct()
    stored = files.agg(F.sum("file_size")).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism, -(-stored // PART_BYTES))


def enrich_entities(spark: SparkSession, root: str) -> DataFrame:
    """Listing names and parents attached to every point row."""
    return point_rows(spark, root).select(
        "payload_id",
        *D.ORDINAL,
        "level",
        "entity_id",
        "entity_name",
        "parent_country_id",
        "parent_country_name",
    )


def resolve_units(spark: SparkSession, root: str) -> DataFrame:
    """Unit per distinct (metric, datasource) of the point rows."""
    rows = expanded_points(spark, root)
    return E.resolve_units(rows, parse_datasource_listing(spark, root))


def collapse_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Point rows equal in every column, collapsed with their number of copies."""
    return D.collapse_exact_duplicates(point_rows(spark, root, by_month=True)).drop(S.MONTH)


def long_table(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """The long table: one row per point key with its winner and competitor count."""
    return long_by_month(spark, root, window).drop(S.MONTH)


def long_by_month(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """The long table with its column ``month``: grouping it by level, entity, month and others needs no shuffle."""
    return D.dedupe_long_keys(point_rows(spark, root, window, by_month=True))


def build_long_table(spark: SparkSession, root: str) -> DataFrame:
    return long_table(spark, root)


def dedupe_long_keys(spark: SparkSession, root: str) -> DataFrame:
    """Winner value and file per point key, with the number of competing rows."""
    return long_table(spark, root).select(*D.POINT_KEY, "value", "raw_file", "duplicate_key_count")


def write_long_table(long: DataFrame, path: str) -> None:
    """Write the long table partitioned by level (country and region are pruned separately)."""
    long.write.mode("overwrite").partitionBy("level").parquet(path)


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    quarantine.write.mode("overwrite").parquet(path)


# The file listing stated in SQL over the landed payload table, used as a test oracle.
SCAN_PAYLOAD_FILES_SQL = r"""
SELECT payload_id,
       raw_file,
       CASE WHEN len(string_split(raw_file, '/')) >= 4 THEN string_split(raw_file, '/')[1] END AS level,
       CASE WHEN len(string_split(raw_file, '/')) >= 4 THEN string_split(raw_file, '/')[2] END AS datasource_dir,
       CASE WHEN len(string_split(raw_file, '/')) >= 4 THEN string_split(raw_file, '/')[3] END AS entity_dir,
       CASE WHEN regexp_matches(raw_file, '(^|/)[0-9]+_[0-9]+\.json$')
            THEN CAST(regexp_extract(raw_file, '([0-9]+)_([0-9]+)\.json$', 1) AS BIGINT) END AS raw_window_start_ts,
       CASE WHEN regexp_matches(raw_file, '(^|/)[0-9]+_[0-9]+\.json$')
            THEN CAST(regexp_extract(raw_file, '([0-9]+)_([0-9]+)\.json$', 2) AS BIGINT) END AS raw_window_end_ts
FROM payloads
WHERE raw_file LIKE '%.json'
"""
