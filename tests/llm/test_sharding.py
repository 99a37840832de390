"""Shards: balance, gapless slots, copies kept together, hot groups divided."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from tidysignal.llm import sharding


def shards_of(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    return shards


def test_balance_slots_and_groups(spark, scratch):
    rng = random.Random(12)
    texts = [None, "", "é ß"] + [f"{i} " + "ab " * int(rng.expovariate(1 / 300)) for i in range(6000)]
    texts += ["hot copy " * 20] * 3000 + ["few " * 9] * 5
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    rows = sharding.assign_shards(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards = shards_of(rows)
    assert sorted(shards) == list(range(16))
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(sizes) < 1.02 * min(sizes)
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(body) + 1, zlib.crc32(body))
    assert len({r.shard for r in rows if texts[r.doc_id] == "few " * 9}) == 1
    assert len({r.shard for r in rows if texts[r.doc_id] == "hot copy " * 20}) > 8
    sharding.write_shards(docs, f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert {(r.doc_id, r.shard, r.slot) for r in written.collect()} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_groups_that_fit_a_shard_stay_whole(spark):
    copies = {f"text {i:03}": 2 for i in range(100)} | {"text 110": 10, "text 118": 18}
    texts = [t for t, n in copies.items() for _ in range(n)] + [f"text {i}" for i in range(200, 292)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(docs).collect()
    places = defaultdict(set)
    for r in rows:
        places[texts[r.doc_id]].add(r.shard)
    assert all(len(shards) == 1 for shards in places.values())
    assert all(18 <= len(own) <= 22 and sorted(r.slot for r in own) == list(range(len(own))) for own in shards_of(rows).values())


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert sharding.assign_shards(spark.createDataFrame([], schema)).count() == 0
    rows = sharding.assign_shards(spark.createDataFrame([(None, None), (None, None), (1, "a"), (1, "a")], schema)).collect()
    assert len(rows) == 4 and all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards_of(rows).values())
