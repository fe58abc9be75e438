import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from deskpulse.llm.simhash import fingerprint_links, index_places, near_duplicates
from tests.llm.rows import SCHEMA, corpus


def plain_fingerprint(text):
    """One bit at a time, from the definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    """Smallest member of each group, by comparing every pair."""
    label = {p: p for p in prints}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p

    for a, b in combinations(label, 2):
        if (a ^ b).bit_count() <= bits:
            label[root(a)] = root(b)
    return {p: root(p) for p in label}


def test_documents_equal_comparing_all_pairs(spark):
    rows = corpus(11, 120)
    marks = [plain_fingerprint(r[1]) for r in rows]
    group = components(marks, 4)
    smallest = {}
    for (doc_id, *_), mark in zip(rows, marks):
        if doc_id is not None:
            smallest[group[mark]] = min(smallest.get(group[mark], doc_id), doc_id)
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "fingerprint").repartition(5)
    got = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect())
    assert got == Counter((r[0], m, smallest.get(group[m])) for r, m in zip(rows, marks))


def dense_prints(seed):
    """Fingerprints in clusters, with differences spread over bytes or packed into few, and lone ones."""
    rng = random.Random(seed)
    out = {0, 2**64 - 1, 2**63}
    for _ in range(30):
        center = rng.getrandbits(64)
        for _ in range(rng.choice([1, 20])):
            flips = rng.sample(range(64), rng.choice([1, 3, 4, 5])) if rng.random() < 0.5 else rng.sample(range(8), 4)
            out.add(center ^ sum(1 << f for f in flips))
    return sorted(out)


@pytest.mark.parametrize("bits, width, part", [(4, 3, 2048), (4, 4, 2048), (2, 3, 2048), (0, 3, 2048), (4, 3, 3)])
def test_links_miss_no_close_pair(spark, monkeypatch, bits, width, part):
    monkeypatch.setattr("deskpulse.llm.simhash.LIST_PART", part)
    prints = dense_prints(bits + width)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    edges = [(a % 2**64, b % 2**64) for a, b in
             fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), bits, width).collect()]
    label = components(prints, bits)
    assert all(label[a] == label[b] for a, b in edges)
    joined = {p: {p} for p in prints}
    for a, b in edges:
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            for p in joined[b]:
                joined[p] = joined[a]
    assert len({id(s) for s in joined.values()}) == len(set(label.values()))


@pytest.mark.parametrize("width, lists", [(3, 20), (4, 70)])
def test_any_four_places_hold_an_indexed_set(width, lists):
    places = index_places(width)
    assert len(places) == lists
    assert all(any(set(p) <= set(four) for p in places) for four in combinations(range(8), 4))


def test_more_bits_than_the_index_covers_are_refused(spark):
    with pytest.raises(ValueError):
        fingerprint_links(spark.createDataFrame([(1,)], "fingerprint long"), 5)


def test_empty_table_and_empty_texts(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(4, None, "en", "a", None), (2, " \n", "en", "a", 2), (9, "a b", None, None, 3)]
    got = {tuple(r)[::2] for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(4, 2), (2, 2), (9, 9)}
