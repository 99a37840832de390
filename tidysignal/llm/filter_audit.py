"""What each filter of a chain removes, for every order in which the filters can run.

Each filter leaves one table of the rows that fail it.  Left-anti joins with
these tables give the survivors of every set of filters, left-semi joins those
of them that a next filter removes.  Texts are read once; the joins move row
numbers only.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.llm.tables import add_from_text, documents, stored
from tidysignal.sources.tables import read_table

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
COPY_SALTS = 16  # tasks that the copies of one text are dealt to


def text_failures(texts: list[str]) -> list[pa.Array]:
    """For each text: under 200 words, under half of its words distinct, over 2% capitals, holds a symbol; and its digest."""
    rows = []
    for text in texts:
        body = text.encode()
        words = body.split()
        capitals = len(body) - len(body.translate(None, CAPITALS))
        rows.append((
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * capitals > 2 * len(text),
            len(body.translate(None, SYMBOLS)) < len(body),
            hashlib.sha256(body).digest(),
        ))
    return [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, [pa.bool_()] * 4 + [pa.binary()])]


def repeats_earlier(rows: DataFrame, key: str, digest: str) -> DataFrame:
    """``row`` of those whose digest a row with a smaller key has too."""
    copies = rows.groupBy(digest).agg(F.min(key).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = copies.select(F.col(digest).alias("__digest"), "first", F.explode(F.sequence(F.lit(0), F.lit(COPY_SALTS - 1))).alias("salt"))
    same = (F.col(digest) == F.col("__digest")) & (F.pmod("row", F.lit(COPY_SALTS)) == F.col("salt"))
    return rows.join(copies, same).where(F.col(key) > F.col("first")).select("row")


def _survivors(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``rows`` once for every set of filters they survive, named in ``passed``."""
    rows = rows.withColumn("passed", F.array().cast("array<string>"))
    for name, ids in failing.items():
        rows = rows.withColumn("applied", F.explode(F.array(F.lit(False), F.lit(True))))
        rows = rows.join(ids.select(F.col("row").alias("failed")), F.col("applied") & (F.col("row") == F.col("failed")), "left_anti")
        rows = rows.withColumn("passed", F.when(F.col("applied"), F.array_append("passed", F.lit(name))).otherwise(F.col("passed"))).drop("applied")
    return rows


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame], labels: list[str]) -> DataFrame:
    """What every filter does at every place of every order, for each ``part`` of the rows.

    ``rows`` holds ``row`` (unique, never null), ``part`` and a boolean column
    for each of ``labels``; ``failing`` names the filters and gives the ``row``s
    that fail each.  Columns: part, filter_order (filter names), step (from 1),
    and counts within the part: kept, removed, redundant (fail the filter but went
    earlier), unique_fails (fail no other filter), removed with each label
    (``<label>_lost``), and shapley, the filter's removals summed over all orders.
    """
    anywhere = None
    for ids in failing.values():
        anywhere = ids if anywhere is None else anywhere.union(ids)
    failing_rows = rows.join(anywhere, "row", "left_semi")
    survivors = stored(_survivors(failing_rows, failing), "survivors")
    counted = [F.count("*").alias("n"), *[F.count_if(label).alias(label) for label in labels]]
    removals = None
    for name, ids in failing.items():
        removed = survivors.where(~F.array_contains("passed", name)).join(ids, "row", "left_semi")
        removed = removed.groupBy("part", F.array_append("passed", F.lit(name)).alias("chain")).agg(*counted)
        removals = removed if removals is None else removals.unionByName(removed)
    totals = rows.groupBy("part").agg(*counted).withColumn("chain", F.array().cast("array<string>"))
    # At most one row for each filter and set of filters before it, so an array per part is small.
    entry = F.struct(F.array_join("chain", "\u0001").alias("key"), F.struct("n", *labels).alias("value"))
    found = removals.unionByName(totals).groupBy("part").agg(F.map_from_entries(F.collect_list(entry)).alias("found"))
    return _by_order(stored(found, "filter-removals"), sorted(failing), list(failing), labels)


def _by_order(found: DataFrame, names: list[str], numbered: list[str], labels: list[str]) -> DataFrame:
    """The rows of :func:`audit_filters` from the removals that ``found`` holds for each set of filters before one."""
    nothing = F.struct(*[F.lit(0).cast("long").alias(c) for c in ["n", *labels]])

    def removed(before: Column, name: Column) -> Column:
        """What ``name`` removes after the filters ``before``, in any order."""
        in_order = F.filter(F.array(*map(F.lit, numbered)), lambda f: F.array_contains(before, f))
        return F.coalesce(F.col("found")[F.array_join(F.array_append(in_order, name), "\u0001")], nothing)

    orders = F.array(*[F.array(*map(F.lit, order)) for order in permutations(names)])
    steps = found.withColumn("filter_order", F.explode(orders)).select("*", F.posexplode("filter_order").alias("at", "name"))
    own = F.col("at") + 1
    before = F.slice("filter_order", 1, F.col("at"))
    steps = steps.withColumn("here", removed(before, F.col("name")))
    steps = steps.withColumn("alone", removed(F.array().cast("array<string>"), F.col("name"))["n"])
    others = F.filter("filter_order", lambda f: f != F.col("name"))
    steps = steps.withColumn("only", removed(others, F.col("name"))["n"])
    gone = F.transform(F.slice("filter_order", 1, own), lambda f, i: removed(F.slice("filter_order", 1, i), f)["n"])
    steps = steps.select(
        "part", "filter_order", own.cast("int").alias("step"), "name",
        (F.col("found")[""]["n"] - F.aggregate(gone, F.lit(0).cast("long"), lambda a, b: a + b)).alias("kept"),
        F.col("here.n").alias("removed"), (F.col("alone") - F.col("here.n")).alias("redundant"), F.col("only").alias("unique_fails"),
        *[F.col(f"here.{label}").alias(f"{label}_lost") for label in labels],
    )
    shares = steps.groupBy(F.col("part").alias("__part"), F.col("name").alias("__name")).agg(F.sum("removed").alias("shapley"))
    same = F.col("part").eqNullSafe(F.col("__part")) & (F.col("name") == F.col("__name"))
    return steps.join(shares, same).drop("name", "__part", "__name")


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five usual text filters over all documents, by source: A short, B repetitive, C capitals, D symbols, E copies.

    A null text is empty and a null source the empty string.  Rows with equal
    keys are documents of their own; one without a key is no copy of others and
    has no label.
    """
    source = documents(spark, tables_dir).select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    judged = add_from_text(source, "text", "A boolean, B boolean, C boolean, D boolean, digest binary", text_failures, ["doc_id", "part"])
    table = read_table(spark, tables_dir, "labels")
    labels = table.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    judged = stored(judged.withColumn("row", F.monotonically_increasing_id()), "judged-documents")
    rows = stored(judged.join(labels, "doc_id", "left").select("row", "part", "good", "toxic"), "labelled-documents")
    failing = {name: stored(judged.where(name).select("row"), f"fails-{name}") for name in "ABCD"}
    failing["E"] = stored(repeats_earlier(judged, "doc_id", "digest"), "fails-E")
    return audit_filters(rows, failing, ["good", "toxic"]).withColumn("filter_order", F.array_join("filter_order", ""))
