"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints that differ in at most ``d`` of their 64 bits have at least ``8 - d``
of their eight bytes in common, place by place.  An inverted index lists the
fingerprints under what they hold at chosen sets of byte places, so that any two
with four common bytes meet in at least one list.  For every pair that meets, the
common bytes are tallied; pairs that reach the guaranteed number are verified bit
by bit.  No pair is missed, and each list stays small: it spans three bytes, or
four in very large corpora.

Equal fingerprints are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components, smallest_labels
from deskpulse.llm.tables import staged, table
from deskpulse.llm.tokens import text_chunks

SEED = 42                # of the hash that shingles are given
MOST_BITS = 4            # differing bits up to which two fingerprints must share four bytes
LONG_LISTS = 2**27       # fingerprints from which lists span four bytes, not three
LIST_PART = 2048         # fingerprints of one list that a task compares with each other
HELD_ROWS = 200_000      # index rows that a task looks at together
SHINGLES_AT_ONCE = 500_000


def fingerprint(text: str, n: int = 4) -> int:
    """The SimHash of a text's ``n``-word shingles, repeats included, as a signed number.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with
    fewer words gives its whole word sequence as one shingle; one without words
    has fingerprint 0.  A bit is set if it is set in over half of the hashes.
    """
    from xxhash import xxh64_digest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    stops = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 32), len(data))
    starts = np.append(0, stops[:-1] + 1)
    count = max(1, len(words) - n + 1)
    starts, stops = starts[:count], stops[-count:]
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        ends = zip(starts[at:at + SHINGLES_AT_ONCE].tolist(), stops[at:at + SHINGLES_AT_ONCE].tolist())
        hashes = b"".join([xxh64_digest(data[a:b], SEED) for a, b in ends])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def document_fingerprints(docs: DataFrame, n: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every document; null texts count as empty."""
    def prints(batches):
        for rows, texts in text_chunks(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "fingerprint": pa.array([fingerprint(t, n) for t in texts], pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, fingerprint long")


def index_places(width: int) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte places such that any four of the eight places contain one of them.

    Four places are all sets of four.  For three, places are dealt to three
    groups in a circle; a set lies in one group, or has two places in a group
    and one in the next.
    """
    def chosen(places):
        held = [sum(p % 3 == g for p in places) for g in range(3)]
        return 3 in held or any(held[g] == 2 and held[(g + 1) % 3] == 1 for g in range(3))

    return [c for c in combinations(range(8), width) if width == 4 or chosen(c)]


def close_pairs(lists: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints in the same list that differ in at most ``bits`` bits; ``lists`` is sorted."""
    at = np.arange(len(lists))
    ends = np.searchsorted(lists, lists, side="right")
    found = []
    for step in range(1, len(lists)):
        at = at[at + step < ends[at]]
        if not len(at):
            break
        differ = prints[at] ^ prints[at + step]
        shared = sum(((differ >> np.uint64(8 * place)) & np.uint64(255)) == 0 for place in range(8))
        near = np.flatnonzero(shared >= 8 - bits)
        near = near[np.bitwise_count(differ[near]) <= bits]
        found.append((prints[at[near]], prints[at[near] + step]))
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def fingerprint_links(prints: DataFrame, bits: int = MOST_BITS, width: int = 3) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints which differ in at most ``bits`` bits."""
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"fingerprints can be linked at 0 to {MOST_BITS} differing bits")
    places = index_places(width)
    byte = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(255) for p in range(8)]
    entries = F.array(*[sum((byte[p] * 256**i for i, p in enumerate(held)), F.lit(no * 256**width).cast("long"))
                        for no, held in enumerate(places)])
    index = prints.select("fingerprint", F.explode(entries).alias("list"))
    # A list longer than a part is cut, and every two of its parts are compared in a place of their own.
    long = (index.groupBy("list").agg(F.ceil(F.count("*") / LIST_PART).alias("parts")).where("parts > 1"))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    cut = (index.join(staged(long, "long-lists"), "list", "left").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
           .select("list", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"))

    def compare(lists, marks):
        a, b = close_pairs(lists, marks.view(np.uint64), bits)
        nodes, at = np.unique(np.concatenate([a, b]).view(np.int64), return_inverse=True)
        label = smallest_labels(len(nodes), at[:len(a)], at[len(a):])
        far = label != np.arange(len(nodes))
        return pa.RecordBatch.from_pydict({"a": nodes[far], "b": nodes[label[far]]})

    def links(batches):
        keys, marks = np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            keys = np.concatenate([keys, np.stack(columns[:3], axis=1)])
            marks = np.concatenate([marks, columns[3]])
            if len(marks) < HELD_ROWS:
                continue
            number = run_numbers(keys)
            whole = np.searchsorted(number, number[-1])   # the last list may go on in the next batch
            yield compare(number[:whole], marks[:whole])
            keys, marks = keys[whole:], marks[whole:]
        if len(marks):
            yield compare(run_numbers(keys), marks)

    order = ["list", "low", "high"]
    return cut.repartition(*order).sortWithinPartitions(*order).mapInArrow(links, "a long, b long")


def run_numbers(keys: np.ndarray) -> np.ndarray:
    """For sorted rows of keys, the number of the run of equal rows that each belongs to."""
    return np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])


def near_duplicates(docs: DataFrame, n: int = 4, bits: int = MOST_BITS) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it belongs to.

    Columns: ``doc_id``, ``fingerprint`` (signed) and ``component_id``, the
    smallest id that links between fingerprints with at most ``bits`` differing
    bits lead to; null if no document of the group has an id.  Rows are kept one
    by one, repeated ones too.  Texts without words share fingerprint 0 and are
    linked like any other.
    """
    prints = staged(document_fingerprints(docs, n), "fingerprints")
    groups = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")),
                    "distinct-fingerprints")
    width = 3 if groups.count() < LONG_LISTS else 4
    links = staged(fingerprint_links(groups.select("fingerprint"), bits, width), "links")
    if links.isEmpty():
        linked = groups.withColumn("component", F.col("fingerprint"))
    else:
        linked = (groups.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left")
                  .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"), F.sum("copies").alias("members"))
    # Documents on their own need no answer: theirs is their own id.
    answers = (linked.join(smallest.where("members > 1"), "component")
               .select("fingerprint", F.struct("smallest").alias("answer")))
    return prints.join(staged(answers, "answers"), "fingerprint", "left").select(
        "doc_id", "fingerprint",
        F.when(F.col("answer").isNotNull(), F.col("answer.smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of the whole ``documents`` table, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
