import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.manifest import check_documents
from tests.llm.rows import SCHEMA, corpus


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The last node, and for each node the (before, after) texts on its way up."""
    paths = [[] for _ in nodes]
    held = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k in range(len(run)):
                for i in held[at + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(h(*run))
            joined.append([i for part in held[at:at + 16] for i in part])
        nodes, held = above, joined
    return nodes[0], paths


def expected(rows, received):
    """One tuple per row, from the definition; ``received`` gives the text that arrived."""
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        sources[row[3]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*r) for r in sources[s]]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    out = set()
    for s, above in zip(order, upper):
        for row, path in zip(sources[s], trees[s][1]):
            node = leaf(row[0], received(row[0], row[1]), *row[2:])
            for before, after in path + above:
                node = h(before, node, after)
            proof = h(*(a + b for a, b in path + above))
            out.add((row[0], leaf(*row), trees[s][0], root, proof, node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1, "": 2, "é": 16}, {"a": 300, "b": 257, "Z": 1},
                                   {f"s{i}": 1 + i % 2 for i in range(40)}])
def test_trees_of_many_shapes(spark, sizes):
    rows = [(1000 * k + i, ["Made Up", None, "", "É x"][i % 4], "en" if i % 3 else None, s, i)
            for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn(
        "received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = check_documents(docs)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {tuple(r) for r in got.collect()} == expected(
        rows, lambda i, text: text.lower() if text and i % 3 == 0 else text)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = corpus(8, 30)
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("tree", "place", "digest", "range")})
    got = check_documents(docs.withColumn("received", F.col("text"))).collect()
    assert len(got) == len(rows) and all(r.verified for r in got)
    assert sorted(r.leaf for r in got) == sorted(leaf(*r) for r in rows)
    assert not any(r.verified for r in check_documents(docs.withColumn("received", F.lit("other"))).collect())


def test_empty_table(spark):
    assert check_documents(spark.createDataFrame([], SCHEMA).withColumn("received", F.lit("x"))).collect() == []
