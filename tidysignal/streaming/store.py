"""Stored tables that batches of new files change, without rewriting or reading what they do not touch.

Every batch adds its rows under ``batches``; from time to time they are merged
into the table under ``merged``, of which only the partitions they touch are
replaced.  A read takes the merged table and the batches since, and merges only
the partitions that both hold.

A batch that runs again replaces its own rows, and one that is merged already
changes nothing.  When merging stops halfway, some partitions hold the batch
and others do not: each row names its last batch, so the next run sees which.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


@dataclass(frozen=True)
class StoredTable:
    """A table under ``path``, partitioned by its column ``part``.

    ``merge`` turns the rows of several batches (column ``batch``) into those of
    the table and keeps the latest batch in ``batch``.  It must not matter
    whether it gets all batches at once or its own result and the later ones,
    and it must leave the rows of a single batch as they are.
    """

    spark: SparkSession
    path: str
    columns: str  # DDL of the columns beside part and batch
    merge: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = ()  # rows of a merged file are sorted by these, so that readers can skip most of it

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(f"{self.columns}, part string, batch int").parquet(f"{self.path}/{folder}")

    def merged_up_to(self) -> int:
        """The last batch that is completely in the merged table, -1 before the first."""
        if not path_exists(self.spark, f"{self.path}/progress"):
            return -1
        return self.spark.read.schema("batch int").parquet(f"{self.path}/progress").agg(F.max("batch")).first()[0]

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of a batch, in place of those of an earlier attempt."""
        if batch > self.merged_up_to():
            rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/batches/batch={batch}")

    def batch_rows(self, after: int, upto: int | None = None) -> DataFrame:
        """The rows of the batches from ``after`` (exclusive) to ``upto``; the folders of others are not read."""
        rows = self._read("batches").where(F.col("batch") > after)
        return rows if upto is None else rows.where(F.col("batch") <= upto)

    def _parts(self, upto: int | None) -> tuple[DataFrame | None, DataFrame]:
        """The merged table without the partitions that later batches touch, and these after merging."""
        recent = self.batch_rows(self.merged_up_to(), upto)
        # At most one row for each partition of the table.
        batches = {r.part: r.n for r in recent.groupBy("part").agg(F.count_distinct("batch").alias("n")).collect()}
        quiet, held, marks = None, None, []
        if path_exists(self.spark, f"{self.path}/merged"):
            merged = self._read("merged")
            quiet, held = merged.where(~F.col("part").isin(*batches)), merged.where(F.col("part").isin(*batches))
            marks = [tuple(r) for r in held.groupBy("part").agg(F.max("batch")).collect()]
        alone = F.col("part").isin(batches.keys() - {part for part, _ in marks} - {part for part, n in batches.items() if n > 1})
        single, several = recent.where(alone), recent.where(~alone)
        if marks:
            known = F.broadcast(self.spark.createDataFrame(marks, "part string, mark int"))
            waiting = several.join(known, "part", "left").where(F.col("mark").isNull() | (F.col("batch") > F.col("mark"))).drop("mark")
            several = held.unionByName(waiting)
        return quiet, single.unionByName(self.merge(several))

    def rows(self, upto: int | None = None) -> DataFrame:
        """The table after the last batch, or after ``upto`` if no later one is merged."""
        quiet, changed = self._parts(upto)
        return changed if quiet is None else quiet.unionByName(changed)

    def merge_batches(self) -> None:
        """Merge all batches so far into the table, replacing only the partitions they touch."""
        last = self.batch_rows(self.merged_up_to()).agg(F.max("batch")).first()[0]
        if last is None:
            return
        _, changed = self._parts(last)
        dealt = changed.hint("rebalance", "part").sortWithinPartitions("part", *self.order)
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{self.path}/merged")
        self.spark.createDataFrame([(last,)], "batch int").write.mode("append").parquet(f"{self.path}/progress")


def latest_by(group: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps, of each group, the rows of the last batch that has any."""

    def merge(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*group).agg(F.max("batch").alias("last"))
        same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"last.{c}")) for c in group]
        kept = rows.alias("rows").join(last.alias("last"), [*same, F.col("rows.batch") == F.col("last.last")], "left_semi")
        return kept.select("rows.*")

    return merge
