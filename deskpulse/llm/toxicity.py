"""Tell toxic texts by how well they compress with what toxic and ordinary texts have in common.

There are two zstandard dictionaries, one of the words that mark toxic texts and
one trained on ordinary words.  A word marks toxic texts if it stands in more of
them than chance explains; no share of them is asked for, so that the words of
languages with few texts count too.  Each distinct word of a text is a window of
its own (written twice, so that there is something to compress).  Its gain is the number
of bytes that the toxic dictionary saves over the better of the ordinary one and
none at all.  The largest gain in a text is compared with a threshold calibrated
on labelled texts.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tables import staged, table
from deskpulse.llm.tokens import text_chunks

TRAIN_ROWS = 4000     # labelled texts of each class that the model is fitted on, at most
ERROR_LEVEL = 0.05    # chance that any word is taken for a toxic one wrongly
ORDINARY_BYTES = 16384
MIN_MATCH = 6         # shortest string that a dictionary may save
KNOWN_WORDS = 400_000

find_words = re.compile(rb"[a-z\x80-\xff]+").findall


def distinct_words(text: str) -> set[bytes]:
    return set(find_words(text.encode("utf-8", "surrogatepass").lower()))


def word_window(word: bytes) -> bytes:
    return b" %b %b " % (word, word)


class ToxicityModel(NamedTuple):
    """Two dictionaries, the gain from which a text counts as toxic, and a limit on window lengths.

    No window of a toxic word compresses to more than ``longest`` bytes; a word
    whose window does only shares a part with toxic words, and has no gain.
    """

    toxic: bytes
    ordinary: bytes
    threshold: float
    longest: int


class WindowScorer:
    """Compares window lengths under a model's two dictionaries."""

    def __init__(self, model: ToxicityModel):
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, min_match=MIN_MATCH, strategy=zstandard.STRATEGY_LAZY2, write_content_size=False,
            write_checksum=False, write_dict_id=False)
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=settings) for d in (model.toxic, model.ordinary))
        self.plain = zstandard.ZstdCompressor(compression_params=settings)
        self.longest = model.longest
        self.known: dict[bytes, int] = {}

    def gain(self, word: bytes) -> int:
        found = self.known.get(word)
        if found is None:
            window = word_window(word)
            other = min(len(self.plain.compress(window)), len(self.ordinary.compress(window)))
            toxic = len(self.toxic.compress(window))
            found = other - toxic if toxic <= self.longest else 0
            if len(self.known) < KNOWN_WORDS:
                self.known[word] = found
        return found

    def largest_gain(self, text: str) -> int:
        return max(map(self.gain, distinct_words(text)), default=0)


def train_dictionary(words: list[bytes], size: int) -> bytes:
    """A dictionary of what recurs in lines drawn from the words."""
    draw = random.Random(3)
    pool = [w for w in words for _ in range(max(1, 20_000 // len(words)))]
    draw.shuffle(pool)
    lines = [b" ".join(pool[i:i + 12]) for i in range(0, len(pool), 12)]
    try:
        trained = zstandard.train_dictionary(size, lines).as_bytes()
    except zstandard.ZstdError:   # too little to learn from: the lines themselves serve
        return b" ".join(lines)[-size:]
    return trained[-(size * 3 // 4):]   # the text at the end, without the coding tables before it


def without_near_copies(texts: list[tuple[str, int]]):
    """The texts that share at most half of their six smallest four-word hashes with earlier ones."""
    seen: set[int] = set()
    for text, toxic in texts:
        words = find_words(text.encode("utf-8", "surrogatepass").lower())
        marks = sorted({zlib.crc32(b" ".join(words[i:i + 4])) for i in range(max(1, len(words) - 3))})[:6]
        if 2 * len(seen.intersection(marks)) <= len(marks):
            yield text, toxic
        seen.update(marks)


def log_chance(toxic: int, ordinary: int, share: float) -> float:
    """Chernoff's bound on the chance that so many of a word's texts are toxic, as a logarithm.

    ``share`` is the share of toxic texts among all.
    """
    found = toxic / (toxic + ordinary)
    if found <= share:
        return 0.0
    rest = ordinary * math.log((1 - found) / (1 - share)) if ordinary else 0.0
    return -(toxic * math.log(found / share) + rest)


def fit_model(texts: list[tuple[str, int]]) -> ToxicityModel | None:
    """Fit dictionaries and threshold to labelled texts; None if no word tells the classes apart."""
    counts, sizes = (Counter(), Counter()), [0, 0]
    for text, toxic in without_near_copies(texts):   # copies of one text are no further evidence
        counts[toxic].update(distinct_words(text))
        sizes[toxic] += 1
    share, level = sizes[1] / max(1, sum(sizes)), math.log(ERROR_LEVEL / max(1, len(counts[1])))
    chances = {w: log_chance(k, counts[0][w], share) for w, k in counts[1].items()}
    marks = {w for w, chance in chances.items() if chance < level}
    common = [w for w, _ in counts[0].most_common(30_000) if w not in marks]
    if not marks or not common:
        return None
    windows = b"".join(map(word_window, sorted(marks, key=lambda w: (counts[1][w], w))))
    model = ToxicityModel(windows, train_dictionary(common, ORDINARY_BYTES), 0, 0)
    toxic = WindowScorer(model).toxic
    model = model._replace(longest=max(len(toxic.compress(word_window(w))) for w in marks))
    scorer = WindowScorer(model)
    gains = np.array([scorer.largest_gain(text) for text, _ in texts])
    labels = np.array([toxic for _, toxic in texts], bool)
    weight = np.where(labels, 1 / max(1, labels.sum()), 3 / max(1, (~labels).sum()))   # false alarms weigh more
    cuts = range(2, max(3, int(gains.max()) + 1))
    best = min(cuts, key=lambda cut: weight[(gains >= cut) != labels].sum())
    return model._replace(threshold=best - 0.5)


def held_out(doc_id: Column) -> Column:
    """The fifth of all ids that is never learned from; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel | None:
    """Fit a model on at most ``rows`` labelled documents of each class, drawn by hash."""
    by_hash = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= rows))
    texts = (docs.select("doc_id", "text").join(F.broadcast(staged(chosen.select("doc_id", "toxic"), "labelled")), "doc_id")
             .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))
    return fit_model([(r["text"] or "", r["toxic"]) for r in texts.sort("doc_id").collect()])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every document.

    Only the text is looked at.  Null and empty texts, and all texts if there
    is no model, score as texts without any gain.
    """
    def score(batches):
        scorer = WindowScorer(model) if model else None
        threshold = model.threshold if model else 5.0
        for rows, texts in text_chunks(batches):
            gains = np.array([scorer.largest_gain(t) if scorer else 0 for t in texts], float)
            scores = 1 / (1 + np.exp(threshold - gains))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"), "score": scores,
                "predicted": (scores >= 0.5).astype(np.int32)})

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table, learned from ``labels``."""
    docs = table(spark, folder, "documents")
    return score_toxicity(docs, train_toxicity(docs, table(spark, folder, "labels")))
