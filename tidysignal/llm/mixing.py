"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysignal.llm.tables import WORD, documents, stored

CYCLE = (5, 2, 1)
SEED = 17


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """``sources`` with ``weight``: the values of ``cycle`` in turn, by code point of the source, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), place % len(cycle)))


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the size each gives to the mix.

    The mix takes ``share`` times all sizes, dealt by weight; a source gives at
    most ``most`` times its own size, and what it cannot give goes to the others
    by weight.  In order of size per weight the sources reach that limit one
    after the other, so running sums over this table (a row per source) find
    where it ends.
    """
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = F.coalesce(F.sum("limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    limited = sources.withColumn("limit", F.lit(most) * F.col("source_size"))
    levels = limited.withColumn("level", (F.lit(share) * F.sum("source_size").over(everything) - before) / rest)
    below = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "source", "level"))
    target = F.least("limit", F.coalesce(F.min(below).over(everything)["level"] * F.col("weight"), F.col("limit")))
    return levels.withColumn("target", target).drop("limit", "level")


def with_copies(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    The rate of a source is its target over its size.  Each row is taken
    floor(rate) times, and once more when a number drawn from its key is below
    the remaining fraction, so reruns agree.  A null source is a source of its
    own; rows that repeat a key are taken alike.
    """
    docs = docs.drop("source_size", "target", "copies")
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    targets = stored(source_targets(cyclic_weights(sizes)), "mixing-targets")
    targets = targets.select(F.col("source").alias("__source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")
    return docs.join(targets, F.col(source).eqNullSafe(F.col("__source"))).drop("__source").withColumn("copies", copies)


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The mix: rows of ``docs``, each as often as it is taken.  Sizes are words of the text."""
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(key).alias("key"), word_count(text).alias("size"))
    taken = with_copies(rows, key="key").where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    sized = stored(documents(spark, tables_dir).select("doc_id", "source", word_count().alias("size")), "document-sizes")
    return with_copies(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
