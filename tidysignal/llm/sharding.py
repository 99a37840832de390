"""Shards that are balanced in bytes, tokens and rows together, by vector bin packing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysignal.llm.mixing import word_count
from tidysignal.llm.tables import documents, stored

LEAST_BUNDLES = 4096
BUNDLE_ROWS = 50_000
# A group of copies that fills more than this part of a shard is packed by itself, and numbered in pieces of this size.
LARGE_PART = 1 / 64
LAW = "bytes"
# Weight of bytes, tokens and rows when a shard is chosen.
WEIGHTS = np.array([4.0, 1.0, 1.0])


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``sizes`` (bytes, tokens, rows).

    From the largest on, each goes where the dot product of its sizes with the
    residual capacity is highest; all shards have the mean load as capacity.
    """
    scaled = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    residual = np.ones((shards, sizes.shape[1]))
    chosen = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-(scaled * WEIGHTS).sum(axis=1), kind="stable"):
        chosen[i] = np.argmax(residual @ (scaled[i] * WEIGHTS))
        residual[chosen[i]] -= scaled[i]
    return chosen


def assign_shards(docs: DataFrame, text: str = "text", key: str = "doc_id", shards: int = 16) -> DataFrame:
    """One row per row of ``docs``: key, size (UTF-8 bytes plus 1), text_crc32, shard and slot.

    Equal texts form a group and share a shard, unless the group alone exceeds
    the mean load of one; then its rows are dealt out by key.  Small groups are
    bundled by hash, and the driver packs the bundles: a few thousand, and one
    more for every BUNDLE_ROWS rows.  Slots number the rows of a shard from 0
    without gaps: each piece of a bundle starts where the one before it ends, so
    no task numbers a large group alone.  A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    light = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        word_count(text).alias("tokens"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.xxhash64(body).alias("group"),
    )
    light = stored(light, "document-sizes")
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = light.agg(*sums).first()
    bundles = LEAST_BUNDLES + total.rows // BUNDLE_ROWS
    load = F.greatest(*[F.col(c) / max(1, total[c] or 0) for c in ("bytes", "tokens", "rows")]) * shards
    # The loads of all groups add up to at most 3 * shards, so this table is small at any scale.
    large = light.groupBy("group").agg(*sums).select("group", load.alias("load")).where(F.col("load") > LARGE_PART)
    dealt = light.join(F.broadcast(large), "group", "left")
    own = F.xxhash64("group", F.pmod(F.xxhash64("key"), F.ceil(F.col("load") / LARGE_PART)))
    dealt = dealt.withColumn("piece", F.when(F.col("load").isNotNull(), own).otherwise(F.pmod("group", F.lit(bundles))))
    dealt = dealt.withColumn("bundle", F.when(F.col("load") <= 1, F.col("group")).otherwise(F.col("piece")))
    dealt = dealt.select("key", "size", "tokens", "text_crc32", "piece", "bundle")
    packed = dealt.groupBy("piece", "bundle").agg(*sums).orderBy("piece").toPandas()
    _, bundle = np.unique(packed["bundle"].to_numpy(np.int64), return_inverse=True)
    packed["shard"] = pack(packed[["bytes", "tokens", "rows"]].groupby(bundle).sum().to_numpy(float), shards)[bundle]
    packed["start"] = packed.groupby("shard")["rows"].cumsum() - packed["rows"]
    places = docs.sparkSession.createDataFrame(packed[["piece", "shard", "start"]], "piece long, shard int, start long")
    within = F.row_number().over(Window.partitionBy("piece").orderBy("key", "text_crc32", "size")) - 1
    return dealt.withColumn("within", within).join(F.broadcast(places), "piece").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", shards: int = 16) -> None:
    """Write ``docs`` with shard and slot to ``path``, a folder per shard.  Keys must be unique and not null."""
    places = assign_shards(docs, text, key, shards).select(key, "shard", "slot")
    placed = docs.drop("shard", "slot").join(places, key)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal size."""
    placed = assign_shards(documents(spark, tables_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit(LAW).alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
