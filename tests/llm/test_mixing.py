import re
from collections import Counter, defaultdict

from deskpulse.llm.mixing import mix_counts, mix_documents
from tests.llm.rows import SCHEMA, corpus


def even_targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    """Share the budget out again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = share * sum(sizes.values()) - sum(target.values())
        each = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if each[s] >= repeats * sizes[s]}
        if not full:
            return target | each
        target |= {s: repeats * sizes[s] for s in full}
        open_ -= full
    return target


def test_targets_sizes_and_taken_words(spark):
    rows = corpus(n=300)
    got = mix_counts(spark.createDataFrame(rows, SCHEMA)).collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((d, size(t)) for d, t, *_ in rows)
    by_source = defaultdict(int)
    for _, text, _, source, _ in rows:
        by_source[source] += size(text)
    want = even_targets(by_source)
    target = {r.source_size: r.target for r in got}
    for source, total in by_source.items():
        assert abs(target[total] - want[source]) < 1e-6 * total
    taken = defaultdict(int)
    for r in got:
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source_size] += r.taken
    longest = max(size(t) for _, t, *_ in rows)
    assert all(abs(taken[total] - target[total]) <= longest for total in taken)


def test_reruns_agree_and_rows_are_repeated_whole(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    first = {(r._id, r._hash, r._copy): r.uses for r in mix_counts(docs.repartition(3)).collect()}
    again = {(r._id, r._hash, r._copy): r.uses for r in mix_counts(docs.repartition(7)).collect()}
    assert first == again
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    rows = Counter(tuple(r) for r in mixed.collect())
    assert sum(rows.values()) == sum(first.values())
    assert set(rows) <= {tuple(r) for r in docs.collect()}


def test_empty_tables(spark):
    assert mix_counts(spark.createDataFrame([], SCHEMA)).collect() == []
    blank = spark.createDataFrame([(1, None, None, None, None), (2, " ", "en", "a", 1)], SCHEMA)
    assert [r.taken for r in mix_counts(blank).collect()] == [0, 0]
