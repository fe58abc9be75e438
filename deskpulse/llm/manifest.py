"""A Merkle tree over a document table, which shows whether a copy of a document is genuine.

Every document is a leaf, the SHA-256 of its fields.  Per source, 16 neighbouring
nodes at a time are hashed into one until a single node, the source's subroot, is
left; the subroots give the root of the whole dataset in the same way.

The tree is persistent: checking a received document makes a new version of it
that copies only the document's ancestors and shares all other nodes.  Each run
of 16 nodes is one row, so a version begins inside its row, and goes on along the
nodes above, which come down to the rows level by level.  No task holds more of
the tree than a run and the path above it, and a source with most of the
documents is spread over as many tasks as any others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.tables import running_total, staged

WIDTH = 16   # neighbouring nodes that are hashed into one
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def digest(*texts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts, one after another."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf_digest(text: str = "text") -> Column:
    """The leaf of a document whose text is in column ``text``.

    Each field counts as its length in UTF-8 bytes, a colon and its value, and a
    null as a dash, so that no two different documents have the same input.
    """
    def field(name):
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*[field(text if name == "text" else name) for name in FIELDS])


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, each node's number from 0 within its ``tree``.

    Nodes are sorted over all tasks and counted range by range.
    """
    ranges = staged(nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "sorted")
    counted = running_total(ranges, ["tree"], "range", order, F.lit(1).cast("long"), "place")
    return counted.withColumn("place", F.col("place") - 1).drop("range")


def is_top() -> Column:
    """Whether a run holds the only node that is left of its tree."""
    return (F.col("run") == 0) & (F.size("members") == 1)


def build_tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash the nodes of each ``tree`` up to one.

    ``nodes`` has ``tree``, ``place``, ``digest`` and any other columns.  Returns
    the runs of every level, lowest first, and ``tree``, ``digest`` and ``level``
    of each tree's last node.
    """
    levels = []
    while True:
        member = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place")])
        runs = staged(nodes.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("run"))
                      .agg(F.array_sort(F.collect_list(member)).alias("members")), "tree-level")
        levels.append(runs)
        nodes = runs.where(~is_top()).select(
            "tree", F.col("run").alias("place"), digest(F.array_join("members.digest", "")).alias("digest"))
        if nodes.isEmpty():
            break
    tops = [runs.where(is_top()).select("tree", F.col("members")[0]["digest"].alias("digest"), F.lit(i).alias("level"))
            for i, runs in enumerate(levels)]
    return levels, reduce(DataFrame.union, tops)


def node_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node of the lowest level with its ``path`` to the root, and its tree's ``top``.

    A path lists, level by level, what stands before and after the node in its
    run.  ``tops`` has ``tree``, ``level`` and ``digest`` of each tree's last
    node, and the ``path`` that goes on above it.
    """
    above = None
    for level in reversed(range(len(levels))):
        parents = tops.where(F.col("level") == level).select(
            "tree", F.lit(0).cast("long").alias("run"), F.col("digest").alias("top"), F.col("path").alias("upper"))
        if above is not None:
            parents = parents.union(above.select("tree", "node.place", "top", "path"))
        siblings = F.col("members.digest")
        node = F.transform("members", lambda m, i: F.struct(
            m.alias("node"), F.array_join(F.slice(siblings, 1, i), "").alias("before"),
            F.array_join(F.slice(siblings, i + 2, WIDTH), "").alias("after")))
        own = F.when(is_top(), F.array().cast(PATH)).otherwise(F.array(F.struct("found.before", "found.after")))
        above = (levels[level].join(parents, ["tree", "run"]).withColumn("found", F.explode(node))
                 .select("tree", "found.node", "top", F.concat(own, "upper").alias("path")))
        if level:
            above = staged(above, "tree-paths")
    return above.select("tree", "node.*", "top", "path")


def check_documents(docs: DataFrame, received: str = "received") -> DataFrame:
    """Check a received text of every document against the tree of the original ones.

    ``docs`` has the documents' own columns and the text to check in column
    ``received``.  Returns per row: ``doc_id``; ``leaf``, ``subroot`` (of its
    source) and ``root`` of the original tree; ``proof_sha256``, the digest of the
    siblings along its path; ``folded_root``, the root of the version in which the
    received text takes the document's place; and ``verified``, whether that is
    still the original root.

    Null texts, sources and ids are values of their own and come first.  Rows that
    share an id are ordered by their leaves.  An empty table gives no rows.
    """
    # A leading letter tells an empty source from a null one and keeps the order.
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    leaves = staged(docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest"),
                                leaf_digest(received).alias("received_leaf")), "leaves")
    levels, subroots = build_tree(numbered(leaves, ["doc_id", "digest"]))
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest", "level")
    upper, top = build_tree(numbered(sources, ["source_tree"]))
    root = top.first()
    tops = node_paths(upper, top.withColumn("path", F.array().cast(PATH)))
    paths = node_paths(levels, staged(tops.select(F.col("source_tree").alias("tree"), "digest", "level", "path"),
                                      "source-paths"))
    siblings = F.array_join(F.transform("path", lambda p: F.concat(p.before, p.after)), "")
    folded = F.aggregate("path", F.col("received_leaf"), lambda node, p: digest(p.before, node, p.after))
    return (paths.select("doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
                         F.lit(root.digest if root else None).cast("string").alias("root"),
                         digest(siblings).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
