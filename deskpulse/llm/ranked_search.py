"""The documents that match each item of a query set best, ranked by their terms.

The search is exact without scoring every pair.  Queries and documents are points
whose coordinates are terms: a query's coordinates are its terms' weights, a
document's the parts that its terms would add to a score.  Both sets are held as
trees whose nodes know the largest value of every coordinate below them.  For a
node of queries and a node of documents, the product of these maxima is the most
that any pair below them can score; if no query there would take such a score into
its list, all those pairs are left out at once.

Queries are read in blocks of bounded size, and each block is searched for in all
documents.  A task keeps the best documents it has seen; these lists are then merged.
"""

from __future__ import annotations

import math
import os
import uuid
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tables import shared_folder, table
from deskpulse.llm.tokens import text_chunks

BLOCK_ITEMS = 512       # queries that are searched for together
BLOCK_TERMS = 10_000    # and their terms; a longer query stands alone
CELLS = 5_000_000       # coordinates of the documents that a task looks at together
LEAF_ITEMS, LEAF_DOCS = 2, 8

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
AS_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order."""
    return text.encode("utf-8", "surrogatepass").translate(AS_TERMS).split()


def term_counts(texts: list[str], numbers: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Length of each text in terms, and text, term number and occurrences for all terms in ``numbers``."""
    split = [terms_of(t) for t in texts]
    lengths = np.array([len(s) for s in split], np.int64)
    found = np.concatenate([np.fromiter(map(numbers.get, s, repeat(-1)), np.int64, len(s)) for s in split])
    place = np.repeat(np.arange(len(texts)), lengths) * len(numbers) + found
    pairs, tf = np.unique(place[found >= 0], return_counts=True)
    return lengths, pairs // max(1, len(numbers)), pairs % max(1, len(numbers)), tf


def corpus_counts(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Number of documents with terms, number of terms in all of them, and how many documents hold each of ``terms``."""
    def count(batches):
        numbers = {t: i for i, t in enumerate(terms)}
        held, total, df = 0, 0, np.zeros(len(terms), np.int64)
        for _, texts in text_chunks(batches):
            lengths, _, term, _ = term_counts(texts, numbers)
            held, total = held + int((lengths > 0).sum()), total + int(lengths.sum())
            df += np.bincount(term, minlength=len(terms))
        seen = np.flatnonzero(df)
        yield pa.RecordBatch.from_pydict({"term": np.append(seen, [-1, -2]), "n": np.append(df[seen], [held, total])})

    sums = dict(map(tuple, docs.select("text").mapInArrow(count, "term long, n long")
                    .groupBy("term").agg(F.sum("n")).collect()))
    return sums.get(-1, 0), sums.get(-2, 0), np.array([sums.get(i, 0) for i in range(len(terms))], np.int64)


def tree_of(points: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Order points so that similar ones are neighbours, and sum them up level by level.

    Groups are halved by the coordinate that is closest to standing in half of
    their points.  Returns the order, the bounds of the leaves in it, and each
    level's coordinate maxima, from the root to the leaves.
    """
    groups, held = [np.arange(len(points))], points > 0
    while len(groups[0]) > leaf:
        halves = []
        for group in groups:
            divider = abs(2 * np.count_nonzero(held[group], axis=0) - len(group)).argmin()
            group = group[np.argsort(points[group, divider], kind="stable")]
            halves += [group[:(len(group) + 1) // 2], group[(len(group) + 1) // 2:]]
        groups = halves
    levels = [np.stack([points[g].max(axis=0) for g in groups])]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum(levels[0][::2], levels[0][1::2]))
    return np.concatenate(groups), np.cumsum([0] + [len(g) for g in groups]), levels


class BestDocuments:
    """The ``k`` best documents seen so far for each query of a block."""

    def __init__(self, weights: np.ndarray, k: int):
        order, self.bounds, self.levels = tree_of(weights, LEAF_ITEMS)
        self.items, self.weights, self.k = order, weights[order], k
        self.weakest = np.ones(len(order))       # the score that gets into a query's list
        self.rows = np.zeros((4, 0), np.int64)   # query, score, whether the id is null, id

    def node_weakest(self, nodes: int) -> np.ndarray:
        """The smallest such score below each node of a level."""
        return np.minimum.reduceat(self.weakest, self.bounds[:-1:(len(self.bounds) - 1) // nodes])

    def add(self, parts: np.ndarray, no_id: np.ndarray, ids: np.ndarray) -> int:
        """Look at more documents, given by what each term adds; returns how many pairs were scored."""
        order, bounds, levels = tree_of(parts, LEAF_DOCS)
        parts, no_id, ids = parts[order], no_id[order], ids[order]
        open_pairs = np.ones((1, 1), bool)
        for depth in range(max(len(levels), len(self.levels))):
            of_items = self.levels[min(depth, len(self.levels) - 1)]
            of_docs = levels[min(depth, len(levels) - 1)]
            for axis, nodes in enumerate((len(of_items), len(of_docs))):
                open_pairs = np.repeat(open_pairs, nodes // open_pairs.shape[axis], axis=axis)
            open_pairs &= of_items @ of_docs.T >= self.node_weakest(len(of_items))[:, None]
        found, scored = [self.rows], 0
        leaf = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for i in np.flatnonzero(open_pairs.any(axis=1)):
            first, last = self.bounds[i:i + 2]
            docs = np.flatnonzero(open_pairs[i, leaf])
            terms = np.flatnonzero(self.levels[-1][i])
            scores = self.weights[first:last, terms] @ parts[np.ix_(docs, terms)].T
            scored += scores.size
            item, doc = np.nonzero(scores >= self.weakest[first:last, None])
            found.append(np.stack([item + first, scores[item, doc].astype(np.int64), no_id[docs[doc]], ids[docs[doc]]]))
        rows = np.concatenate(found, axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self.k]
        last = rows[:, rank == self.k - 1]
        self.weakest[last[0]] = last[1]
        return scored


def weight_matrix(items: list[list[int]], weights: np.ndarray) -> np.ndarray:
    """One row per query with the weights of its terms."""
    matrix = np.zeros((len(items), len(weights)))
    for row, terms in zip(matrix, items):
        row[terms] = weights[terms]
    return matrix


def search_block(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The best documents of every task for each query of a block, given as ``(number, item_id, terms)``."""
    terms = sorted(set().union(*(t for _, _, t in items)))
    n_docs, n_terms, df = corpus_counts(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], float)
    place = {t: i for i, t in enumerate(terms)}
    held = [[place[t] for t in own] for _, _, own in items]
    numbers, item_ids = [n for n, _, _ in items], [i for _, i, _ in items]

    def search(batches):
        best = BestDocuments(weight_matrix(held, weights), k)
        at_once = max(1, CELLS // len(terms))
        for rows, texts in text_chunks(batches, most=4_000_000):
            for start in range(0, len(texts), at_once):
                lengths, doc, term, tf = term_counts(texts[start:start + at_once], place)
                size = 50 + 50 * lengths * n_docs // max(1, n_terms)
                parts = np.zeros((len(lengths), len(terms)))
                parts[doc, term] = 1_000_000_000 * tf // (1000 * tf + 20 * size[doc])
                ids = rows.column("doc_id").slice(start, at_once)
                best.add(parts, ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy())
        item, score, no_id, ids = best.rows
        own = best.items[item]
        yield pa.RecordBatch.from_pydict({
            "item": pa.array([numbers[i] for i in own], pa.int64()), "item_id": pa.array([item_ids[i] for i in own], pa.int64()),
            "doc_id": pa.array(ids, pa.int64(), mask=no_id.astype(bool)), "score": score})

    return docs.select("doc_id", "text").mapInArrow(search, "item long, item_id long, doc_id long, score long")


def item_blocks(items: DataFrame):
    """Blocks of queries, read one after another: lists of ``(number, item_id, terms)``; those without terms are left out."""
    block, size = [], 0
    for number, (item_id, text) in enumerate(items.select("item_id", "text").distinct().toLocalIterator()):
        terms = sorted(set(terms_of(text or "")))
        if block and (len(block) == BLOCK_ITEMS or size + len(terms) > BLOCK_TERMS):
            yield block
            block, size = [], 0
        if terms:
            block.append((number, item_id, terms))
            size += len(terms)
    if block:
        yield block


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    ``items`` has ``item_id`` and ``text``, ``docs`` ``doc_id`` and ``text``.  A
    score adds up, over the item's distinct terms, the term's weight (higher for
    rare ones) times a part that grows with its occurrences and falls with the
    document's length.  Columns: ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``.  Equal scores are ranked by ascending id, null ids last.

    Rows repeated in ``items`` count once; different texts with one id get a list
    each.  Items and documents without terms are in no list; repeated documents
    are ranked one by one.
    """
    spark = docs.sparkSession
    path = os.path.join(shared_folder(spark), f"ranked-documents-{uuid.uuid4().hex}")
    schema = "item long, item_id long, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{path}/block=none")
    for number, block in enumerate(item_blocks(items)):
        search_block(docs, block, k).write.parquet(f"{path}/block={number}")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    found = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best of all ``documents`` for each row of ``benchmark``."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
