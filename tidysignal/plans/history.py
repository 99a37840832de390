"""Every value a point ever had, and when it was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysignal.operators import dedupe as D
from tidysignal.plans.long_table import point_rows
from tidysignal.session import state_folder


def value_versions(rows: DataFrame) -> DataFrame:
    """Versions of each point key from point rows before de-duplication.

    A file's value is its first in document order; of files landed at one time
    the one with the largest payload_id counts.  A version begins where the
    value differs from the one before.
    """
    first_of_last = F.struct((-F.col("payload_id")).alias("newest"), *D.ORDINAL)
    key = [*D.POINT_KEY, *D.dealt_by(rows)]
    landed = rows.groupBy(*key, "landed_at").agg(F.min_by(F.struct("value", "raw_file"), first_of_last).alias("own"))
    in_time = Window.partitionBy(*key).orderBy("landed_at")
    same = (F.row_number().over(in_time) > 1) & F.col("own.value").eqNullSafe(F.lag("own.value").over(in_time))
    versions = landed.withColumn("same", same).where("not same")
    return versions.select(
        *D.POINT_KEY,
        F.col("landed_at").alias("known_from"),
        F.lead("landed_at").over(in_time).alias("known_until"),
        "own.value",
        "own.raw_file",
    )


def build_value_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the history of all points, partitioned by level, and return it; ``known_until`` is null for current values."""
    history = value_versions(point_rows(spark, root, by_month=True))
    out = out or f"{state_folder(spark, 'history')}/value_history"
    history.write.mode("overwrite").partitionBy("level").parquet(out)
    return spark.read.schema(history.schema).parquet(out).select(history.columns)


def long_values_at(history: DataFrame, moment) -> DataFrame:
    """The points and values that were known at ``moment``."""
    known = (F.col("known_from") <= F.lit(moment)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(moment)))
    return history.where(known).select(*D.POINT_KEY, "value")
