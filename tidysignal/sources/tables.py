"""Landed tables under one root folder, one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidysignal.session import configure_session


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    configure_session(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
