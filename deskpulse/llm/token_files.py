"""Token files: the ids of a corpus in document order, packed into 64-bit words.

A file is a Parquet folder whose rows are pages.  A page holds the ids of
consecutive documents, end marks included, in blocks of 128 ids:

* ``doc_ids`` and ``lengths``: the documents of the page and their id counts;
* ``words``: little-endian 64-bit words.  The top four bits are a selector that
  tells how many ids the word holds and how many bits each takes (``LAYOUTS``);
  the first id has the lowest bits.  Selector 15 is the escape for an id that no
  layout holds: the other 60 bits are that id alone;
* ``offsets``: the place in ``words`` where each block starts, so that blocks
  can be decoded side by side or on their own.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tables import shared_folder, table
from deskpulse.llm.tokens import WordEncoder, text_chunks, tokenizer_path

#: (ids per word, bits per id) by selector; the widths fit ids of up to 30 bits.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
           (4, 15), (3, 20), (2, 30))
ESCAPE = 15
BLOCK = 128
PAGE_IDS = 200_000
END_ID = 2

PAGE_SCHEMA = ("shard int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, "
               "words binary, offsets array<int>")


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids into 64-bit words; returns the words and the first word of each block.

    The densest layout that fits is found for a word starting at any id.  All
    blocks then advance together, from the start of one word to the next.
    """
    n, blocks, row = len(ids), -(-len(ids) // BLOCK), BLOCK + LAYOUTS[0][0]
    # A row per block; zeros follow each block and fill up its last word.
    rows = np.zeros((blocks, row), np.uint64)
    full = n // BLOCK
    rows[:full, :BLOCK] = ids[:full * BLOCK].reshape(full, BLOCK)
    if full < blocks:
        rows[full, :n - full * BLOCK] = ids[full * BLOCK:]
    # Bits of the widest id in the next 2, 3, 4 ... ids.
    widest, reach = np.frexp(rows.astype(np.float64))[1].astype(np.uint8), 1
    # A layout that fits somewhere has all sparser ones fit there too, so their number tells the densest.
    fitting = np.zeros((blocks, BLOCK), np.uint8)
    for count, bits in reversed(LAYOUTS):
        step = count - reach   # at most ``reach``, so the two windows leave no gap
        widest, reach = np.maximum(widest[:, :-step], widest[:, step:]), count
        fitting += widest[:, :BLOCK] <= bits
    fitting = fitting.reshape(-1)
    counts = np.array([1] + [c for c, _ in reversed(LAYOUTS)])
    first = np.arange(blocks) * BLOCK
    stop = np.minimum(first + BLOCK, n)
    at, steps = first, []
    while len(at):
        steps.append(at)
        at = at + counts[fitting[at]]
        inside = at < stop
        at, stop = at[inside], stop[inside]
    starts = np.sort(np.concatenate([first[:0], *steps]))
    place, chosen, flat = starts + starts // BLOCK * (row - BLOCK), fitting[starts], rows.reshape(-1)
    words = flat[place] | np.uint64(ESCAPE << 60)
    for s, (count, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(chosen == len(LAYOUTS) - s)
        packed, held = np.full(len(mine), s << 60, np.uint64), place[mine]
        for i in range(count if len(mine) else 0):
            packed |= flat[held + i] << np.uint64(i * bits)
        words[mine] = packed
    return words, np.searchsorted(starts, first)


def unpack_ids(words: np.ndarray, offsets: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that ``pack_ids`` packed, as 32-bit numbers."""
    counts = np.array([c for c, _ in LAYOUTS] + [0] * (ESCAPE - len(LAYOUTS)) + [1])
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(counts[selector]) - counts[selector]
    # A row per block, with room for the zeros that fill up its last word.
    blocks, row = len(offsets), BLOCK + LAYOUTS[0][0]
    block = np.repeat(np.arange(blocks), np.diff(np.append(offsets, len(words))))
    place = before - before[offsets][block] + block * row
    ids = np.zeros(blocks * row, "<u4")
    for s, (count, bits) in [*enumerate(LAYOUTS), (ESCAPE, (1, 60))]:
        mine = np.flatnonzero(selector == s)
        held, at = words[mine], place[mine]
        for i in range(count if len(mine) else 0):
            ids[at + i] = (held >> np.uint64(i * bits)) & np.uint64((1 << bits) - 1)
    return ids.reshape(blocks, row)[:, :BLOCK].reshape(-1)[:n_ids]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode all texts and write them to the new folder ``path`` in ascending ``doc_id`` order.

    Null texts count as empty: just the end mark.  Null ids come first; rows
    that share an id are ordered by their text.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pages(batches):
        encoder = WordEncoder.of(tokenizer)
        held, size, first, shard = [], 0, 0, None

        def page():
            ids = np.frombuffer(b"".join(data for _, data in held), "<u4")
            words, offsets = pack_ids(ids)
            row = {"shard": shard, "first_id": first, "n_ids": len(ids),
                   "doc_ids": [d for d, _ in held], "lengths": [len(data) // 4 for _, data in held],
                   "words": words.astype("<u8").tobytes(), "offsets": offsets.tolist()}
            return pa.RecordBatch.from_pylist([row], schema=out)

        for rows, texts in text_chunks(batches):
            shard = rows.column("shard")[0].as_py()
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                held.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= PAGE_IDS:
                    yield page()
                    held, first, size = [], first + size, 0
        if held:
            yield page()

    out = pa.schema([("shard", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                     ("words", pa.binary()), ("offsets", pa.list_(pa.int32()))])
    (docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .withColumn("shard", F.spark_partition_id())
     .mapInArrow(pages, PAGE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is taken
    over the decoded ids as little-endian 32-bit numbers.
    """
    def documents(batches):
        for batch in batches:
            for page in batch.to_pylist():
                ids = unpack_ids(np.frombuffer(page["words"], "<u8"), np.array(page["offsets"]),
                                 page["n_ids"])
                data, ends = ids.tobytes(), np.cumsum(page["lengths"]) * 4
                starts = ends - np.array(page["lengths"]) * 4
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(page["doc_ids"], pa.int64()),
                    "start": pa.array(starts // 4 + page["page_start"], pa.int64()),
                    "n_tokens": pa.array(page["lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in zip(starts, ends)], pa.int64())})

    pages = spark.read.parquet(path)
    # Pages count the ids before them in their shard, so one number per shard, that is per task that
    # wrote the files, places them all; it is small enough to be sent to every task.
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    shards = pages.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", before.alias("before"))
    placed = pages.join(F.broadcast(shards), "shard").withColumn("page_start", F.col("before") + F.col("first_id"))
    return placed.select("doc_ids", "lengths", "words", "offsets", "n_ids", "page_start").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and read them back."""
    path = os.path.join(shared_folder(spark), f"token-files-{uuid.uuid4().hex}")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, path)
