"""Pack documents into training sequences by bulk-synchronous best fit.

Documents are ranked by length and sequences by the gap that is left in them.
One step takes all documents of the longest remaining length together and sends
them to their successors, the smallest gaps that hold them; the k-th document
gets the k-th gap, so that no two claim the same one.  The gaps shrink and the
next step begins.  Documents of one length are interchangeable, and so are equal
gaps, so a step moves whole runs of them: what has to be gathered is one count
per length, however many documents there are, and each document then finds its
own sequence from its rank alone.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import hash_bucket, running_total, square_buckets, staged, table
from deskpulse.llm.tokens import WordEncoder, text_chunks, tokenizer_path

CAPACITY = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut only where longer than ``capacity``.

    Null texts count as empty and give one piece with the end mark alone.
    """
    end, width = np.array([end_id], "<u4").tobytes(), capacity * 4

    def cut(batches):
        encoder = WordEncoder.of(tokenizer)
        for rows, texts in text_chunks(batches):
            out = []
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += end
                out += [(doc_id, i, i * capacity, len(ids[at:at + width]) // 4, zlib.crc32(ids[at:at + width]))
                        for i, at in enumerate(range(0, len(ids), width))]
            doc_id, piece, start, length, crc = zip(*out)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_id, pa.int64()), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def plan_runs(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """Where runs of equally long pieces go: ``(length, first rank, first sequence, offset)``.

    From its first rank on, a run fills consecutive sequences at one offset.
    """
    gaps = defaultdict(list)   # gap -> runs of sequences (first, count) that have it
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = [g for g in gaps if g >= length and gaps[g]]
            if fitting:
                gap = min(fitting)
                first, count = gaps[gap].pop()
            else:
                # Open as many sequences as the rest needs when each is filled with this length.
                gap, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            used = min(left, count)
            if used < count:
                gaps[gap].append((first + used, count - used))
            runs.append((length, rank, first, capacity - gap))
            if gap > length:
                gaps[gap - length].append((first, used))
            rank, left = rank + used, left - used
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens."""
    pieces = staged(pieces, "pieces")
    sizes = pieces.groupBy("length").count().collect()   # at most ``capacity`` rows
    runs = sorted(plan_runs({r["length"]: r["count"] for r in sizes}, capacity))
    plan = np.array(runs, np.int64).reshape(-1, 4)
    span = np.int64(1) << 48

    def place(batches):
        keys = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = np.searchsorted(keys, length * span + rank - 1, side="right") - 1
            sequence = plan[run, 2] + rank - 1 - plan[run, 1]
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(plan[run, 3])],
                names=[*kept.schema.names, "sequence_id", "offset"])

    order = ["draw", "doc_id", "piece", "ids_crc32"]
    drawn = pieces.withColumn("draw", F.xxhash64("doc_id", "piece", "ids_crc32"))
    buckets = square_buckets(pieces.count())
    ranked = running_total(drawn.withColumn("bucket", hash_bucket(F.col("draw"), buckets)),
                           ["length"], "bucket", order, F.lit(1), "rank")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` and pack all of their pieces into as few sequences as best fit finds."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity, end_id), capacity)


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
