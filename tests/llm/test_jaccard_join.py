import random
import re
from collections import Counter

import numpy as np
import pytest

from deskpulse.llm.components import connected_components
from deskpulse.llm.jaccard_join import drop_similar_documents, open_groups, similar_documents
from tests.llm.rows import SCHEMA, corpus


def brute(rows, n, percent):
    """Shingle sets and component ids by comparing every pair."""
    sets = []
    for _, text, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            smallest[root(i)] = min(smallest.get(root(i), doc_id), doc_id)
    return Counter((r[0], len(s), smallest.get(root(i))) for i, (r, s) in enumerate(zip(rows, sets)))


def edited(seed):
    """Texts with chains of edits around the threshold, and a passage that all of them quote."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(15)]
    rows = []
    for family in range(12):
        text = [f"f{family}x{i}" for i in range(rng.choice([4, 9, 30, 120, 300]))]
        for _ in range(rng.choice([1, 5, 25])):
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                text[rng.randrange(len(text))] = f"e{rng.random()}"
            rows.append((len(rows), " ".join(passage + text), "en", "a", 0))
    return rows


@pytest.mark.parametrize("n, percent, rows", [(4, 85, corpus(3, 150)), (5, 80, edited(1)), (4, 85, edited(2)),
                                              (1, 60, corpus(4, 40))])
def test_components_equal_comparing_all_pairs(spark, n, percent, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "row").repartition(5)
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs, n, percent).collect())
    assert got == brute(rows, n, percent)


def test_large_families_are_compared_group_by_group(spark, monkeypatch):
    monkeypatch.setattr("deskpulse.llm.jaccard_join.GROUP_SETS", 7)
    rows = edited(5)
    got = Counter((r.doc_id, r.n_shingles, r.component_id)
                  for r in similar_documents(spark.createDataFrame(rows, SCHEMA), 4, 85).collect())
    assert got == brute(rows, 4, 85)


def test_sets_are_sent_only_to_groups_that_may_hold_a_similar_one(spark, monkeypatch):
    monkeypatch.setattr("deskpulse.llm.jaccard_join.GROUP_SETS", 10)
    monkeypatch.setattr("deskpulse.llm.jaccard_join.PART_OF_UNION", 1000)
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 2**64, 40, np.uint64)
    sets = []
    for i in range(100):   # every fourth set has a near copy, in another group; all quote one passage
        own = np.concatenate([passage, rng.integers(0, 2**64, 60, np.uint64)])
        sets.append((i, own))
        if i % 4 == 0:
            sets.append((i + 101, np.concatenate([own[:-5], rng.integers(0, 2**64, 5, np.uint64)])))
    members = spark.createDataFrame([(7, i, bytearray(np.sort(s).tobytes()), len(s)) for i, s in sets],
                                    "component long, set_id long, shingles binary, size long")
    sent = {(r.set_id, r.own, r.other) for r in open_groups(members, 80).collect()}
    groups = -(-len(sets) // 10)
    pairs = {(i, i + 101) for i in range(0, 100, 4)}
    assert sent == {(a, a % groups, b % groups) for pair in pairs for a, b in (pair, pair[::-1])}
    alone = {r.set_id for r in open_groups(members, 80, split=False).collect()}
    assert alone == {i for pair in pairs for i in pair}


def test_one_document_of_each_group_stays(spark):
    rows = corpus(6, 80)
    out = drop_similar_documents(spark.createDataFrame(rows, SCHEMA))
    groups = {(d, c) for d, n, c in brute(rows, 5, 80) if n}
    kept = [r.doc_id for r in out.collect() if (r.text or "").split()]
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert len(kept) == sum(1 for d, c in groups if d == c) + sum(1 for d, n, c in brute(rows, 5, 80) if c is None and n)
    assert sum(not (r.text or "").strip(" \t\n\x0b\x0c\r") for r in out.collect()) == sum(
        not (t or "").strip(" \t\n\x0b\x0c\r") for _, t, *_ in rows)


def test_empty_and_unlinked_tables(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    one = spark.createDataFrame([(4, "a b", "en", "a", 3), (5, None, None, None, None)], SCHEMA)
    assert sorted((r.doc_id, r.component_id) for r in similar_documents(one).collect()) == [(4, 4), (5, 5)]


def test_components_of_long_chains(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:])) + [(100, 101), (102, 101), (103, 103)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(60)} | {(i, 100) for i in (100, 101, 102)}
