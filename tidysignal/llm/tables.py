"""Helpers the corpus operators share: reading a corpus table and storing an intermediate result once."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidysignal.session import checkpoint_dir
from tidysignal.sources.tables import read_table

# A word is a run of characters other than ASCII white space, as bytes.split() cuts it.
WORD = r"[^\x20\x09-\x0D]+"

# Text that a task holds as Python strings at a time, together with what is made from it.
PORTION_BYTES = 4 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table under ``tables_dir``."""
    return read_table(spark, tables_dir, "documents")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``pages`` table under ``tables_dir``."""
    return read_table(spark, tables_dir, "pages")


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors see, named by ``spark.checkpoint.dir``; a new scratch folder only on a local master."""
    folder = checkpoint_dir(spark)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-"))
        folder = checkpoint_dir(spark)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back.

    Later stages start from the files, so a lost executor costs no recomputation,
    readers prune columns, and Spark knows the true size when it picks a join.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into parts of equally many rows, with some PORTION_BYTES in column ``at`` each."""
    rows = max(1, batch.num_rows * PORTION_BYTES // max(PORTION_BYTES, batch.column(at).nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def add_from_text(
    docs: DataFrame,
    text: str,
    fields: str,
    compute: Callable[[list[str]], list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Append the columns ``fields`` (DDL), which ``compute`` makes from the texts of an Arrow batch.

    ``keep`` lists the columns to carry along, all by default; one that a new
    column shares its name with is replaced.  A null text is given as empty.
    The work stays in the task that reads the text.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias("__text") if text not in keep else F.lit(None).alias("__text"))
    at = keep.index(text) if text in keep else len(keep)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, at):
                made = compute([t or "" for t in part.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays(part.columns[: len(keep)] + made, names=keep + new.names)

    return source.mapInArrow(add, StructType(source.schema.fields[: len(keep)] + new.fields))
