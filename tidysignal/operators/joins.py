"""Joins against dimension tables with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped to every executor.  Entity metadata,
# unit and coverage lookups are a few hundred bytes per row, so the bound keeps
# a broadcast in the tens of megabytes; beyond it the join falls back to a
# shuffled join that scales with both sides.
MAX_BROADCAST_ROWS = 200_000


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a dimension ``small``: broadcast when its row count is within bounds.

    The count runs one small job over the dimension's own inputs; the large side
    is never scanned for it.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on, how=how)


def dimension_product(entities: DataFrame, dimension: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Every entity paired with every row of a listing (e.g. all datasources).

    The product is the result asked for.  A listing of at most ``max_rows`` is
    shipped to the entities, so nothing is shuffled; a longer one is left to Spark.
    """
    if dimension.count() > max_rows:
        return entities.crossJoin(dimension)
    key = "__pair_key"
    return entities.withColumn(key, F.lit(0)).join(F.broadcast(dimension.withColumn(key, F.lit(0))), key).drop(key)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (series keys may hold NULL parts).

    The right side's keys are renamed first, so the join is well defined even
    when both sides derive from the same DataFrame; the output keeps the left
    side's key columns once.
    """
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


# A bit table tells "surely not" from "perhaps" at 8 MB whatever the input; a full one only lets more rows through.
TABLE_BITS = 1 << 26
PART_BITS = 1 << 15


def split_by_match(rows: DataFrame, few: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may occur in ``few``, and those whose surely does not.

    The keys of ``few`` set bits in a table that every task gets, so rows
    without a match need no shuffle.  A null key matches a null key.
    """
    bit = F.pmod(F.xxhash64(F.col(key)), F.lit(TABLE_BITS))
    parts = few.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / PART_BITS).alias("__part"))
    table = F.broadcast(parts.agg(F.bitmap_construct_agg(F.col("bit") % PART_BITS).alias("__bits")))
    at = bit % PART_BITS
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    marked = rows.withColumn("__part", F.floor(bit / PART_BITS)).join(table, "__part", "left")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return marked.where(found).select(columns), marked.where(~found).select(columns)


def rows_without_match(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` does not occur in ``known``; only keys are shuffled, whatever else the rows hold.

    The bit table is wrong about few keys: these are looked up exactly and sent to the rows.
    """
    perhaps, new = split_by_match(rows, known, key)
    mistaken = perhaps.select(key).distinct().join(known.select(key), key, "left_anti")
    return new.unionByName(perhaps.join(F.broadcast(mistaken), key, "left_semi").select(*[F.col(f"`{c}`") for c in rows.columns]))
