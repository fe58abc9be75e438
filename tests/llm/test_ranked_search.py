import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from deskpulse.llm import ranked_search
from deskpulse.llm.ranked_search import BestDocuments, ranked_documents
from tests.llm.rows import SCHEMA, corpus


def terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def brute(docs, items, k):
    """Score every pair from the definition; one list per distinct item row."""
    counts = [(d[0], Counter(terms(d[1]))) for d in docs]
    counts = [(d, c, sum(c.values())) for d, c in counts if c]
    total, n_docs = sum(n for *_, n in counts), len(counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = Counter()
    for item_id, text in set(items):
        scored = []
        for doc_id, c, n in counts:
            m = 50 + 50 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, no_id, doc_id) in enumerate(sorted(scored)[:k], 1):
            out[item_id, rank, None if no_id else doc_id, -score] += 1
    return out


@pytest.mark.parametrize("k, items_at_once, cells", [(5, 512, 5_000_000), (50, 3, 2000), (2, 512, 20_000)])
def test_lists_equal_scoring_all_pairs(spark, monkeypatch, k, items_at_once, cells):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", items_at_once)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    rows = corpus(21, 150)
    rng = random.Random(4)
    items = [(i, " ".join(rng.sample((r[1] or "").split(), min(12, len((r[1] or "").split()))))) for i, r in enumerate(rows[::9])]
    items += [(900, None), (901, " - "), (902, "W1 w2, w3!"), (902, "w9"), (902, "w9"), (None, "É漢字 w1"), (903, "absent")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "item_id").repartition(4)
    found = ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == brute(rows, items, k)


def test_batches_that_cannot_enter_a_list_are_left_out():
    rng = np.random.default_rng(3)
    weights = np.kron(np.eye(4), rng.integers(1, 9, (16, 10)))     # four subjects with terms of their own
    best = BestDocuments(weights, 3)
    for batch in range(5):
        parts = np.kron(np.eye(4), rng.integers(0, 9, (64, 10)))
        ids = np.arange(256) + 256 * batch
        scored = best.add(parts.astype(float), np.zeros(256, bool), ids)
        assert scored <= weights.shape[0] * 256 / 3


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b", "en", "a", 3)], SCHEMA)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(none, items).collect() == []
    assert ranked_documents(one, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in ranked_documents(one, items).collect()] == [(1, 1, 1)]
