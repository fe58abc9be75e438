"""Mix sources to target weights by weighted fair queueing.

Each source sends its documents in a fixed random order, a second time once the
first pass is over.  A document's finish time is the words its source has sent
by then, divided by the source's target; in the order of finish times all
sources advance in step with their targets.  The mix is that order, cut off
where the budget of words is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tables import (ROW_KEY, WORD, hash_bucket, running_total, square_buckets,
                                  staged, table, with_row_key)

WEIGHTS = (3, 1, 2)   # repeated over the sources in code-point order, null last
SHARE = 1.5           # words of the mix per word of the corpus
REPEATS = 2           # times that a document may be used


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """``source``, ``source_no``, ``source_size`` and ``target`` words of each source.

    Targets share the budget by weight; one that would exceed ``repeats`` times
    its source stops there and the excess is shared again among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    by_room = Window.orderBy("room", "source_no")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
               .withColumn("room", F.col("most") / F.col("weight")))
    # In order of room, a source is full if its even share of what is left exceeds its room.
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(share)
            - F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most"))
    rest = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = F.min(F.when(F.col("level") < F.col("room"), F.struct("room", "source_no", "level"))
                  ).over(everything)["level"]
    return (sources.withColumn("level", left / rest)
            .withColumn("target", F.least("most", F.coalesce(F.col("weight") * level, "most")))
            .select("source", "source_no", "source_size", "target"))


def finish_time(use: int) -> Column:
    """Virtual time at which a document has been sent for the ``use``-th time, from 0."""
    return (F.col("sent") + F.lit(use) * F.col("source_size")) / F.col("target")


def finish_limit(queued: DataFrame, share: float, repeats: int, buckets: int) -> float:
    """The finish time at which the mix has used up its budget of words."""
    uses = F.explode(F.array(*[finish_time(k) for k in range(repeats)])).alias("finish")
    sent = (queued.where("size > 0 and target > 0").select("size", "source_no", "draw", uses)
            .withColumn("slot", F.floor(F.col("finish") * buckets)))
    budget = queued.agg((F.sum("size") * share).alias("budget")).first()["budget"]
    before = F.sum("words").over(Window.orderBy("slot")) - F.col("words")
    slot = (sent.groupBy("slot").agg(F.sum("size").alias("words")).withColumn("before", before)
            .where(F.col("before") < F.lit(budget)).orderBy(F.desc("slot")).first())
    if slot is None:
        return 0.0
    inside = F.sum("size").over(Window.orderBy("finish", "source_no", "draw")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (sent.where(F.col("slot") == slot["slot"]).withColumn("before", inside + slot["before"])
            .where(F.col("before") < F.lit(budget)).agg(F.max("finish")).first()[0])


def mix_counts(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, repeats: int = REPEATS,
               seed: int = 17) -> DataFrame:
    """How often the mix uses each document.

    Returns one row per document: ``doc_id``, ``size`` in words (null text: 0),
    ``source_size``, ``target``, ``uses``, ``taken`` = uses x size, ``finish``
    (its first finish time) and the row key.  Null is a source of its own.
    Documents without words are never used.  The same rows and seed give the
    same mix, in whatever order they arrive.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = staged(with_row_key(docs.select("doc_id", "source", "text").withColumn("size", size))
                   .select("doc_id", "source", "size", *ROW_KEY), "sizes")
    targets = staged(source_targets(sizes, weights, share, repeats), "targets")
    buckets = square_buckets(sizes.count())
    drawn = (sizes.join(targets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("draw", F.xxhash64(F.lit(seed), *ROW_KEY))
             .withColumn("bucket", hash_bucket(F.col("draw"), buckets)))
    queued = staged(running_total(drawn, ["source_no"], "bucket", ["draw", *ROW_KEY],
                                  F.col("size"), "sent"), "queued")
    limit = F.lit(finish_limit(queued, share, repeats, buckets))
    uses = sum(((finish_time(k) <= limit).cast("int") for k in range(repeats)), F.lit(0))
    return (queued.withColumn("uses", F.when((F.col("size") > 0) & (F.col("target") > 0), uses)
                              .otherwise(0))
            .withColumn("taken", F.col("uses") * F.col("size"))
            .withColumn("finish", F.when(F.col("uses") > 0, finish_time(0)))
            .select("doc_id", "size", "source_size", "target", "uses", "taken", "finish", *ROW_KEY))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, repeated as often as the mix uses them.

    Rows come in the order of their finish times, which interleaves the sources
    by target.  Takes the options of ``mix_counts``; keeps the columns of ``docs``.
    """
    use = F.struct("_copy", F.col("uses").alias("n"), "finish", (F.col("source_size") / F.col("target")).alias("pass"))
    # One row for all copies of a row, so that texts are joined where the copies were counted, without moving again.
    counts = mix_counts(docs, **options).groupBy("_id", "_hash").agg(F.array_sort(F.collect_list(use)).alias("_uses"))
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    used = (with_row_key(rows).join(counts.where(F.exists("_uses", lambda u: u["n"] > 0)), ["_id", "_hash"])
            .select("_row", *ROW_KEY, F.get("_uses", F.col("_copy") - 1).alias("_use")).where("_use.n > 0"))
    return (used.withColumn("_again", F.explode(F.sequence(F.lit(0), F.col("_use.n") - 1)))
            .orderBy(F.col("_use.finish") + F.col("_again") * F.col("_use.pass"), *ROW_KEY)
            .select("_row.*"))


def mix_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the whole ``documents`` table takes from each document."""
    return mix_counts(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "uses")
