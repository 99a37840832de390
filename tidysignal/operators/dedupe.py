"""De-duplication of point rows: exact repeats, then one winner per point key.

Exact repeats can only come from one file (``raw_file`` is a column), and inside
a file only from a series whose header repeats in that file, or from one point
whose items or measures collapse to the same metric and variant.  Rows of that
kind carry ``repeat_risk``; every other row is known to be distinct.  The key
de-duplication therefore runs as ONE aggregation on the point key with map-side
partial aggregation: plain rows are counted, at-risk rows are counted as a set
of distinct rows, and the winner is a ``min_by`` over a total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINT_KEY = ["timestamp_utc", "level", "entity_id", "metric", "series_variant"]

LONG_COLUMNS = [
    "timestamp_utc",
    "level",
    "entity_type",
    "entity_id",
    "entity_name",
    "parent_country_id",
    "parent_country_name",
    "datasource",
    "subtype",
    "metric",
    "series_variant",
    "value",
    "unit",
    "source_fields_json",
    "step_seconds",
    "native_step_seconds",
    "raw_file",
    "raw_window_start_ts",
    "raw_window_end_ts",
]

NON_KEY_COLUMNS = [c for c in LONG_COLUMNS if c not in POINT_KEY]

# Position of a row in its file: series, point, list item, measure.
ORDINAL = ["series_pos", "point_pos", "item_pos", "key_pos"]


def dealt_by(rows: DataFrame) -> list[str]:
    """The column by which ``rows`` were dealt, if they were; it follows from the time, so groups stay the same."""
    return [c for c in ("month",) if c in rows.columns]


def collapse_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Rows equal in all 19 columns become one, with the number of copies.

    All copies of a row sit in the task that read their file, so the map-side
    partial aggregation already collapses them before the shuffle.
    """
    return rows.groupBy(*LONG_COLUMNS, *dealt_by(rows)).agg(F.count(F.lit(1)).alias("n_copies"))


def winner_order() -> F.Column:
    """Total order for the key winner: lineage JSON, file, steps (text by code point, nulls last), position."""
    parts = []
    for c in ["source_fields_json", "raw_file", "step_seconds", "native_step_seconds"]:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c)]
    parts += [F.col(c) for c in ORDINAL]
    return F.struct(*parts)


def dedupe_long_keys(rows: DataFrame) -> DataFrame:
    """One winner per point key and the number of distinct rows that had the key.

    ``rows`` must carry the 19 long columns, the ordinal columns and ``repeat_risk``.
    """
    distinct_at_risk = F.collect_set(F.when(F.col("repeat_risk"), F.struct(*NON_KEY_COLUMNS)))
    agg = rows.groupBy(*POINT_KEY, *dealt_by(rows)).agg(
        F.count_if(~F.col("repeat_risk")).alias("n_plain"),
        F.size(distinct_at_risk).alias("n_at_risk"),
        F.min_by(F.struct(*NON_KEY_COLUMNS), winner_order()).alias("w"),
    )
    return agg.select(
        *POINT_KEY,
        *[F.col(f"w.{c}").alias(c) for c in NON_KEY_COLUMNS],
        (F.col("n_plain") + F.col("n_at_risk")).cast("bigint").alias("duplicate_key_count"),
        *dealt_by(rows),
    ).select(*LONG_COLUMNS, "duplicate_key_count", *dealt_by(rows))
