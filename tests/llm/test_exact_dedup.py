import hashlib
import random
from collections import defaultdict

from deskpulse.llm.exact_dedup import (INDEX_SCHEMA, CuckooIndex, exact_duplicates, update_index)
from tests.llm.rows import SCHEMA, corpus


def test_groups_equal_brute_force(spark):
    rows = corpus()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        bare = (text or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    want = sorted(((d, min(g)[3], len(g), d == min(g)[3], sha) for sha, g in groups.items()
                   for *_, d in g), key=str)
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "digest"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == want


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_index_keeps_exactly_the_live_digests():
    rng = random.Random(2)
    keys = [rng.randbytes(32) for _ in range(3000)]
    index, live = CuckooIndex(rows=4), set()
    for _ in range(9000):
        key = rng.choice(keys)
        if rng.random() < 0.6:
            assert index.insert(key) == (key not in live)
            live.add(key)
        else:
            assert index.delete(key) == (key in live)
            live.discard(key)
    assert all((k in index) == (k in live) for k in keys)
    row = index.to_row(0)
    again = CuckooIndex.from_row(row["digests"], row["filter"])
    assert all((k in again) == (k in live) for k in keys)


def test_stored_index_takes_insertions_and_deletions(spark):
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(50)]
    index = spark.createDataFrame([], INDEX_SCHEMA)
    add = spark.createDataFrame([(bytearray(k), True) for k in keys], "digest binary, live boolean")
    drop = spark.createDataFrame([(bytearray(k), False) for k in keys[:20]], "digest binary, live boolean")
    index = update_index(update_index(index, add, 3), drop, 3)
    left = {r.digests[i:i + 32] for r in index.collect() for i in range(0, len(r.digests), 32)}
    assert {bytes(k) for k in left} == set(keys[20:])
