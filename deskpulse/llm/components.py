"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.tables import staged


CHUNK_EDGES = 1_000_000   # edges that a task joins up at once


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0 to ``n`` - 1, the smallest node that edges lead to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def local_stars(edges: DataFrame) -> DataFrame:
    """Other edges with the same components: each task ties the nodes it can join up to their smallest one."""
    def tie(a, b):
        nodes, at = np.unique(np.concatenate([*a, *b]), return_inverse=True)
        half = len(at) // 2
        root = nodes[smallest_labels(len(nodes), at[:half], at[half:])]
        far = root != nodes
        return pa.RecordBatch.from_pydict({"a": nodes[far], "b": root[far]})

    def stars(batches):
        a, b, size = [], [], 0
        for batch in batches:
            a.append(batch.column(0).to_numpy())
            b.append(batch.column(1).to_numpy())
            size += len(batch)
            if size >= CHUNK_EDGES:
                yield tie(a, b)
                a, b, size = [], [], 0
        if size:
            yield tie(a, b)

    return edges.select("a", "b").mapInArrow(stars, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    In each round every task first joins up what its own edges connect.  Then
    every node takes the smallest label among itself and its neighbours, and
    edges are redrawn between labels.  Edges inside one label vanish; the rest
    is at most half as many nodes as before.
    """
    labels = None
    edges = staged(local_stars(edges.where("a != b")), "edges")
    while True:
        ways = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        parents = staged(ways.groupBy(F.col("a").alias("from"))
                         .agg(F.least(F.col("from"), F.min("b")).alias("to")), "parents")
        if labels is None:
            labels = parents.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            labels = staged(labels.join(parents, F.col("component") == F.col("from"), "left")
                            .select("node", F.coalesce("to", "component").alias("component")), "labels")
        new_a, new_b = (parents.select(F.col("from").alias(c), F.col("to").alias(f"new_{c}")) for c in "ab")
        redrawn = (edges.join(new_a, "a").join(new_b, "b").where("new_a != new_b")
                   .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")))
        edges = staged(local_stars(redrawn).distinct(), "edges")
        if edges.isEmpty():
            return labels
