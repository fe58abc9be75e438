"""Exact duplicates, found through cuckoo filters over the digests of live texts.

Texts are equal when they agree after all ASCII white space is deleted.  Every
text is reduced to the SHA-256 of what remains.  The digests are spread over
buckets; each bucket keeps its live digests (the content that hits are checked
against) and a cuckoo filter, which answers most questions about new digests
without touching that content and, unlike a Bloom filter, can forget a digest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import staged, table

SLOTS = 4          # fingerprints per filter row
MAX_MOVES = 200    # displaced fingerprints before the filter counts as full
SPREAD = 32        # partial groups that one text's copies are first counted in
BUCKET_DIGESTS = 50_000

INDEX_SCHEMA = "bucket long, digests binary, filter binary"


class CuckooIndex:
    """The live digests of one bucket, with a cuckoo filter in front of them."""

    def __init__(self, digests=(), rows: int = 64, table: np.ndarray | None = None):
        self.live = dict.fromkeys(digests)
        if table is None:
            self._build(max(rows, 1 << math.ceil(math.log2(max(1, len(self.live)) / SLOTS + 1) + 0.2)))
        else:
            self.table = table

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """The fingerprint (never 0) and the two filter rows where it may stand."""
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") % len(self.table)
        return mark, first, self._other(first, mark)

    def _other(self, row: int, mark: int) -> int:
        return (row ^ (mark * 0x5BD1E995)) & (len(self.table) - 1)

    def _build(self, rows: int) -> None:
        """Fill a new filter from the stored digests, doubling it until all fit."""
        self.table = np.zeros((rows, SLOTS), dtype=np.uint16)
        while not all(self._place(d) for d in self.live):
            rows *= 2
            self.table = np.zeros((rows, SLOTS), dtype=np.uint16)

    def _place(self, digest: bytes) -> bool:
        mark, row, other = self._places(digest)
        if (self.table[row] == 0).sum() < (self.table[other] == 0).sum():
            row = other
        for move in range(MAX_MOVES):
            free = np.flatnonzero(self.table[row] == 0)
            if len(free):
                self.table[row, free[0]] = mark
                return True
            slot = (mark + move) % SLOTS
            mark, self.table[row, slot] = int(self.table[row, slot]), mark
            row = self._other(row, mark)
        return False

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        if mark not in self.table[first] and mark not in self.table[second]:
            return False
        return digest in self.live

    def insert(self, digest: bytes) -> bool:
        """Add a digest; false if it was live already."""
        if digest in self:
            return False
        self.live[digest] = None
        if not self._place(digest):
            self._build(len(self.table) * 2)
        return True

    def delete(self, digest: bytes) -> bool:
        """Forget a live digest; false if there is none."""
        if digest not in self:
            return False
        del self.live[digest]
        mark, first, second = self._places(digest)
        row = first if mark in self.table[first] else second
        self.table[row, np.flatnonzero(self.table[row] == mark)[0]] = 0
        return True

    def to_row(self, bucket: int) -> dict:
        return {"bucket": bucket, "digests": b"".join(self.live), "filter": self.table.tobytes()}

    @classmethod
    def from_row(cls, digests: bytes, filter: bytes) -> CuckooIndex:
        keys = [digests[i:i + 32] for i in range(0, len(digests), 32)]
        return cls(keys, table=np.frombuffer(filter, np.uint16).reshape(-1, SLOTS).copy())


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``n_chars`` of every text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, " \t\n\x0b\x0c\r", "")
    return docs.select("doc_id", F.unhex(F.sha2(bare.cast("binary"), 256)).alias("digest"),
                       F.length(text).cast("long").alias("n_chars"))


def digest_bucket(buckets: int):
    """A digest's bucket, from bytes that the filter itself does not use."""
    return F.pmod(F.conv(F.hex(F.substring("digest", 20, 7)), 16, 10).cast("long"), F.lit(buckets))


def update_index(index: DataFrame, changes: DataFrame, buckets: int) -> DataFrame:
    """Apply insertions and deletions to an index and return the new index.

    ``index`` has one row per bucket (``INDEX_SCHEMA``; empty to begin with),
    ``changes`` has ``digest`` and ``live``: true adds a digest, false deletes
    it.  A digest both added and deleted in one call ends up deleted; null
    digests are ignored.
    """
    def apply(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        bucket = int((old if len(old) else new)["bucket"].iloc[0])
        held = (CuckooIndex.from_row(old["digests"].iloc[0], old["filter"].iloc[0])
                if len(old) else CuckooIndex())
        for digest, live in zip(new["digest"], new["live"]):
            held.insert(bytes(digest)) if live else held.delete(bytes(digest))
        return pd.DataFrame([held.to_row(bucket)])

    once = (changes.where(F.col("digest").isNotNull()).groupBy("digest")
            .agg(F.min("live").alias("live")).withColumn("bucket", digest_bucket(buckets)))
    return (index.groupBy("bucket").cogroup(once.groupBy("bucket"))
            .applyInPandas(apply, INDEX_SCHEMA))


def duplicate_groups(digests: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct text: ``digest``, ``group_size`` and the ``keep_id`` that stays.

    Copies are first counted in a few partial groups per text, so a text that
    makes up much of the corpus reaches its bucket as a few rows.  The bucket's
    index then tells first sightings from repeats: a miss in the filter is a
    new text at once, a hit is checked against the digests held.
    """
    def merge(part: pd.DataFrame) -> pd.DataFrame:
        index, groups = CuckooIndex(rows=1 << math.ceil(math.log2(len(part) / SLOTS + 1) + 0.2)), {}
        rows = zip(part["digest"], part["n_rows"], part["n_chars"], part["doc_id"], part["no_id"])
        for digest, n, chars, doc_id, no_id in rows:
            mine = (-chars, no_id, doc_id)
            if index.insert(digest := bytes(digest)):
                groups[digest] = [n, mine]
            else:
                held = groups[digest]
                held[0] += n
                held[1] = min(held[1], mine)
        return pd.DataFrame({
            "digest": list(groups), "group_size": [n for n, _ in groups.values()],
            "keep_id": pd.array([None if best[1] else best[2] for _, best in groups.values()],
                                dtype="Int64")})

    best = F.max(F.struct("n_chars", F.col("doc_id").isNotNull().alias("has_id"),
                          (-F.col("doc_id")).alias("neg_id")))
    partial = (digests.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("part"))
               .agg(F.count("*").alias("n_rows"), best.alias("best"))
               .select("digest", "n_rows", "best.n_chars", (~F.col("best.has_id")).alias("no_id"),
                       F.coalesce(-F.col("best.neg_id"), F.lit(0)).alias("doc_id"),
                       digest_bucket(buckets).alias("bucket")))
    return partial.groupBy("bucket").applyInPandas(
        merge, "digest binary, group_size long, keep_id long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the group of equal texts that it belongs to.

    Columns: ``doc_id``, ``keep_id`` (the longest original text of the group,
    then the smallest id, stays), ``group_size``, ``kept`` and ``text_sha256``.
    Null and empty texts are equal to each other.  Null ids come last among
    equals; rows that repeat the id that stays are all kept.
    """
    digests = staged(text_digests(docs), "digests")
    buckets = max(1, math.ceil(digests.count() / BUCKET_DIGESTS))
    groups = duplicate_groups(digests, buckets)
    # Only texts with copies need the join; skewed ones are split by adaptive execution.
    joined = digests.join(groups.where("group_size > 1"), "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_duplicates(table(spark, folder, "documents"))
