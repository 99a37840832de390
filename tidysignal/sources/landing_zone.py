"""The parsed landing zone: payload documents parsed once and stored with their series and period.

Jobs over landed payloads read it in place of the bodies when it lies beside
them.  Its files are sorted by period, so a job for some months reads few of
them.  Payloads that landed after it was written are parsed as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.operators import series as S
from tidysignal.operators.joins import rows_without_match
from tidysignal.sources import payloads as P
from tidysignal.streaming.store import path_exists

ZONE = "parsed_payloads"

ZONE_COLUMNS = [
    "payload_id", "raw_file", "landed_at", "raw_window_start_ts", "raw_window_end_ts", "parse_ok", "is_object", "all_series",
    "first_point_ts", "last_point_ts",
]


def zone_rows(payloads: DataFrame) -> DataFrame:
    """Payload files with their series objects, and the times of their first and last point."""
    found = S.with_series(P.parsed_payloads(payloads))
    first, last = S.series_period(F.col("all_series"))
    return found.select(*ZONE_COLUMNS[:-2], first.alias("first_point_ts"), last.alias("last_point_ts"))


def write_zone(payloads: DataFrame, path: str) -> DataFrame:
    """Write the parsed documents to ``path``, sorted by period, and the unreadable files to ``<path>_quarantine``."""
    rows = zone_rows(payloads)
    dealt = rows.hint("rebalance").sortWithinPartitions("first_point_ts", "payload_id")
    dealt.write.mode("overwrite").parquet(path)
    zone = payloads.sparkSession.read.schema(rows.schema).parquet(path)
    bad = zone.where("not is_object").select("payload_id", "raw_file", F.when(F.col("parse_ok"), "not_object").otherwise("invalid_json").alias("reason"))
    bad.write.mode("overwrite").parquet(f"{path}_quarantine")
    return zone


def landed_documents(spark: SparkSession, root: str, period: tuple[int, int] | None = None) -> DataFrame:
    """All landed payload files, parsed: from the stored zone as far as it goes, the others from their bodies.

    With a ``period`` (epoch seconds, end exclusive) stored files without a
    point in it are skipped.
    """
    payloads = P.read_payload_table(spark, root)
    path = f"{root.rstrip('/')}/{ZONE}.parquet"
    if not path_exists(spark, path):
        return P.parsed_payloads(payloads)
    zone = spark.read.parquet(path)
    later = rows_without_match(payloads, zone.select("payload_id"), "payload_id")
    if period is not None:
        zone = zone.where((F.col("first_point_ts") < period[1]) & (F.col("last_point_ts") >= period[0]))
    return zone.select(*ZONE_COLUMNS).unionByName(zone_rows(later))
