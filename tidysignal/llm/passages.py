"""Removal of passages that an earlier document holds too, by super-k-mer partitioning.

A window is a run of 13 words.  Its minimiser is the four words in a row in it
with the smallest hash, so equal windows have equal minimisers wherever they
stand.  Consecutive windows with one minimiser travel as one packed string to the
bucket of that minimiser; there the windows are sorted, which brings equal ones
together.  Where a minimiser has too many different runs for one task, each of
its windows travels alone, to the bucket of its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.llm.tables import documents, stored

WINDOW = 13
SEED_WORDS = 4
BUCKET_BYTES = 8 << 20  # of text behind a bucket, on average
MOST_RUNS = 100_000  # of one minimiser that go to one bucket
SAMPLED_RUNS = 2_000  # seen of a minimiser with MOST_RUNS, enough to tell it from others
SAMPLE_WORDS = 256
RUNS_AT_ONCE = 100_000  # packed together by a task, copies among them combined
MIXER = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED = 400_000
# A bit table tells "surely not" from "perhaps" at 8 MB whatever the input; a full one only lets more rows through.
TABLE_BITS = 1 << 26
PART_BITS = 1 << 15
LAST_KEY = (1 << 63) - 1


class WordHashes(dict):
    """64-bit hash of each word, remembered for frequent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


NONE_HOT = np.zeros(0, np.int64)


def super_kmers(
    words: list[bytes], hashes: WordHashes, window: int = WINDOW, hot: np.ndarray = NONE_HOT
) -> Iterator[tuple[int, int, int]]:
    """(first word, end, minimiser) of each longest run of windows with one minimiser; runs cover every window once.

    Each window of a minimiser in ``hot`` is a run of its own, with a hash of all its words in place of the minimiser.
    """
    if len(words) < window:
        return
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    seeds = single[: len(words) - SEED_WORDS + 1]
    for k in range(1, SEED_WORDS):
        seeds = (seeds * MIXER) ^ single[k : k + len(seeds)]
    seeds = seeds * MIXER
    seeds ^= seeds >> np.uint64(32)
    least, span = seeds, 1
    while span < window - SEED_WORDS + 1:  # minima of growing spans, each from two overlapping shorter ones
        step = min(span, window - SEED_WORDS + 1 - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    first = np.r_[True, least[1:] != least[:-1]]
    if len(hot):
        alone = np.flatnonzero(first)
        alone = np.repeat(np.isin(least[alone].view(np.int64), hot), np.diff(np.r_[alone, len(least)]))
        if alone.any():
            whole = single[: len(least)]
            for k in range(1, window):
                whole = (whole * MIXER) ^ single[k : k + len(least)]
            whole = whole * MIXER
            least, first = np.where(alone, whole ^ (whole >> np.uint64(32)), least), first | alone
    starts = np.flatnonzero(first)
    ends = np.r_[starts[1:], len(least)] + window - 1
    yield from zip(starts.tolist(), ends.tolist(), least[starts].view(np.int64).tolist())


def hot_minimisers(docs: DataFrame, window: int, most_runs: int) -> np.ndarray:
    """Minimisers with more than about ``most_runs`` different runs, counted on evenly drawn stretches of all texts.

    A miscount only changes how the work is dealt out, never the result.
    """
    share = min(1.0, SAMPLED_RUNS / most_runs)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, rng = WordHashes(), np.random.default_rng(0)
        for batch in batches:
            found = set()
            for text in batch.column(0):
                body = text.as_py().encode()
                stretches = -(-len(body) // (SAMPLE_WORDS * 6))
                for at in np.flatnonzero(rng.random(stretches) < share).tolist():
                    begin = at * SAMPLE_WORDS * 6
                    words = body[begin : begin + SAMPLE_WORDS * 6 + window * 12].split()
                    for start, end, least in super_kmers(words, hashes, window):
                        found.add((least, xxhash.xxh64_intdigest(b" ".join(words[start:end])) - (1 << 63)))
            columns = np.array(list(found), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["least", "run"])

    runs = docs.select("body").mapInArrow(draw, "least long, run long").distinct()
    hot = runs.groupBy("least").count().where(F.col("count") > most_runs * share).select("least")
    return np.sort(hot.toPandas()["least"].to_numpy(np.int64))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch, made one at a time so that only one text is held twice."""
    return (tuple(value.as_py() for value in row) for row in zip(*batch.columns))


def _bucket_rows(runs: dict[bytes, list[int]], buckets: int) -> pa.RecordBatch:
    """One row per bucket: its runs and their numbers (minimiser, first and last key), compressed."""
    numbers = np.array(list(runs.values()), np.int64).reshape(-1, 3)
    texts = np.array([*runs, None], object)[:-1]
    bucket = numbers[:, 0] % buckets
    order = np.lexsort((numbers[:, 0], bucket))
    own, starts = np.unique(bucket[order], return_index=True)
    press = zstandard.ZstdCompressor(level=1).compress
    parts = np.split(order, starts[1:]) if len(order) else []
    columns = [
        pa.array(own, pa.int64()),
        pa.array([press(b"\n".join(texts[p])) for p in parts], pa.binary()),
        pa.array([press(numbers[p].T.tobytes()) for p in parts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "runs", "numbers"])


def _packed_runs(docs: DataFrame, window: int, buckets: int, hot: np.ndarray) -> DataFrame:
    """Super-k-mers of all texts by bucket, with the smallest and largest key among their documents."""
    shipped = docs.sparkSession.sparkContext.broadcast(hot)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), {}
        for batch in batches:
            for key, text in _rows(batch):
                words = text.encode().split()
                for start, end, least in super_kmers(words, hashes, window, shipped.value):
                    run = b" ".join(words[start:end])
                    known = seen.get(run)
                    if known is None:
                        seen[run] = [least, key, key]
                    elif key < known[1]:
                        known[1] = key
                    elif key > known[2]:
                        known[2] = key
                if len(seen) >= RUNS_AT_ONCE:
                    yield _bucket_rows(seen, buckets)
                    seen = {}
        yield _bucket_rows(seen, buckets)

    return docs.mapInArrow(pack, "bucket long, runs binary, numbers binary")


def _windows(run: bytes, window: int) -> list[bytes]:
    words = run.split(b" ")
    return [b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]


def _first_holders(rows: list[tuple[bytes, int, int]], window: int) -> Iterator[tuple[bytes, list[int]]]:
    """For the packed runs of one minimiser: those with a window that an earlier document holds, and each window's first holder."""
    runs: dict[bytes, list[int]] = {}
    places = []
    for run, first, last in rows:
        if run in runs:
            runs[run][0] = max(runs[run][0], last)
        else:
            runs[run] = [last]
        places += [(w, first, run, i) for i, w in enumerate(_windows(run, window))]
    places.sort(key=itemgetter(0, 1))
    holders = {run: [0] * (run.count(b" ") + 2 - window) for run in runs}
    before, holder = None, 0
    for text, first, run, i in places:
        if text != before:
            before, holder = text, first
        holders[run][i] = holder
    for run, own in holders.items():
        if min(own) < runs[run][0]:
            yield run, own


def _shared_runs(packed: DataFrame, window: int) -> DataFrame:
    """(run, holders): digest of each packed run with repeated windows, and the smallest key that holds each window."""

    def count(bucket: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        texts = [run for packed in bucket.column("runs").to_pylist() for run in unpack(packed).split(b"\n")]
        numbers = [np.frombuffer(unpack(n), np.int64).reshape(3, -1) for n in bucket.column("numbers").to_pylist()]
        least, first, last = np.concatenate(numbers, axis=1)
        order = np.argsort(least, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(least[order]) != 0])
        several = np.minimum.reduceat(first[order], starts) < np.maximum.reduceat(last[order], starts)
        runs, holders = [], []
        for same in (part for part, shared in zip(np.split(order, starts[1:]), several) if shared):
            for run, own in _first_holders([(texts[i], int(first[i]), int(last[i])) for i in same], window):
                runs.append(xxhash.xxh128_digest(run))
                holders.append(own)
        return pa.table({"run": pa.array(runs, pa.binary()), "holders": pa.array(holders, pa.list_(pa.int64()))})

    return packed.groupBy("bucket").applyInArrow(count, "run binary, holders array<long>")


def bit_of(digest: bytes) -> int:
    """Position of a digest in a bit table."""
    return int.from_bytes(digest[:8], "big") % TABLE_BITS


def bit_table(digests: DataFrame, column: str) -> bytes:
    """A table of TABLE_BITS bits with those of all digests set, gathered in parts that Spark combines."""
    bit = F.conv(F.hex(F.substring(column, 5, 4)), 16, 10).cast("long") % TABLE_BITS
    parts = digests.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / PART_BITS).alias("part"))
    table = np.zeros((TABLE_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part in parts.agg(F.bitmap_construct_agg(F.col("bit") % PART_BITS).alias("bits")).toLocalIterator():
        table[part.part] = np.frombuffer(part.bits, np.uint8)
    return table.tobytes()


def is_set(table: bytes, digest: bytes) -> bool:
    bit = bit_of(digest)
    return bool(table[bit >> 3] >> (bit & 7) & 1)


def _occurrences(docs: DataFrame, table: bytes, window: int, hot: np.ndarray) -> DataFrame:
    """(key, text_id, place, run) of the super-k-mers whose digest may be in the table."""
    shipped = docs.sparkSession.sparkContext.broadcast(table)
    shipped_hot = docs.sparkSession.sparkContext.broadcast(hot)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = WordHashes(), shipped.value
        for batch in batches:
            found = []
            for key, text in _rows(batch):
                body = text.encode()
                words, text_id = body.split(), None
                for start, end, _ in super_kmers(words, hashes, window, shipped_hot.value):
                    run = xxhash.xxh128_digest(b" ".join(words[start:end]))
                    if is_set(table, run):
                        text_id = text_id or xxhash.xxh128_digest(body)
                        found.append((key, text_id, start, run))
            columns = list(zip(*found)) or [[]] * 4
            kinds = [pa.int64(), pa.binary(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "text_id", "place", "run"])

    return docs.mapInArrow(find, "key long, text_id binary, place int, run binary")


LEFT = "key long, n_words long, n_removed long, kept_text string"


def _left_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["key", "n_words", "n_removed", "kept_text"])


def _touched(docs: DataFrame, table: bytes) -> DataFrame:
    """The texts whose digest may be in the table."""
    shipped = docs.sparkSession.sparkContext.broadcast(table)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [xxhash.xxh128_digest(body.as_py().encode()) for body in batch.column(1)]
            mask = pa.array([is_set(shipped.value, i) for i in ids], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=["key", "body", "text_id"]).filter(mask)

    return docs.mapInArrow(choose, "key long, body string, text_id binary")


def _whole(docs: DataFrame, table: bytes) -> DataFrame:
    """The words of the texts whose digest is surely not in the table."""
    shipped = docs.sparkSession.sparkContext.broadcast(table)

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in _rows(batch):
                body = text.encode()
                if not is_set(shipped.value, xxhash.xxh128_digest(body)):
                    words = body.split()
                    rows.append((key, len(words), 0, b" ".join(words).decode()))
            yield _left_batch(rows)

    return docs.mapInArrow(pass_on, LEFT)


def _cut(texts: DataFrame, window: int) -> DataFrame:
    """The words of each ``body`` left after those in the windows that begin at ``starts`` went."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body, starts in _rows(batch):
                words = left = body.encode().split()
                if starts:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.array(starts) + window, -1)
                    left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                rows.append((key, len(words), len(words) - len(left), b" ".join(left).decode()))
            yield _left_batch(rows)

    return texts.mapInArrow(cut, LEFT)


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW, most_runs: int = MOST_RUNS
) -> DataFrame:
    """One row per row of ``docs``: key, n_words, n_removed and kept_text, the words left, joined by one space.

    A word goes if a window over it also starts in a document with a smaller
    key.  ``key`` is a whole number; rows that repeat one count as one document,
    and a null key comes after all others.  A null text has no words.  Beyond
    ``most_runs`` runs of one minimiser, its windows are dealt to many tasks.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST_KEY)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    # Each further run takes a byte of text at least, so small tables need no count.
    hot = hot_minimisers(rows, window, most_runs) if size > most_runs else NONE_HOT
    shared = stored(_shared_runs(_packed_runs(rows, window, 1 + size // BUCKET_BYTES, hot), window), "shared-runs")
    found = _occurrences(rows, bit_table(shared, "run"), window, hot).join(shared, "run")
    repeated = F.expr("filter(transform(holders, (h, i) -> if(h < key, place + i, null)), s -> s is not null)")
    found = found.select("key", "text_id", repeated.alias("starts")).where("size(starts) > 0")
    starts = F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")
    removals = stored(found.groupBy("key", "text_id").agg(starts), "removals")
    table = bit_table(removals, "text_id")
    touched = _touched(rows, table).join(removals, ["key", "text_id"], "left").select("key", "body", "starts")
    left = _cut(touched, window).unionByName(_whole(rows, table))
    return left.select(F.when(F.col("key") < LAST_KEY, F.col("key")).alias(key), "n_words", "n_removed", "kept_text")


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, how many of them repeat an earlier document, and a digest of the rest."""
    left = remove_repeated_passages(documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
