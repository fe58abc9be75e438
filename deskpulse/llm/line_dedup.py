"""Remove boilerplate lines: lines that many different sites carry.

A line's spread is the number of distinct sites it stands on.  HyperLogLog
sketches of the sites, merged by plain aggregation, estimate it for all lines at
once; lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import BLANK, staged, table

MIN_SITES = 8      # a line on so many sites is boilerplate; with under 16 sites, one on half of them
SKETCH_BITS = 10   # 1,024 registers: a standard error of about 3%
MARGIN = 0.25      # estimates within this share of the threshold are counted exactly


def line_hash(line: Column) -> Column:
    """A line's identity: its words, whatever white space stands around and between them."""
    return F.xxhash64(F.trim(F.regexp_replace(line, BLANK, " ")))


def text_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """``doc_id``, ``site`` hash and ``line`` hash of each different line with a word in it."""
    lines = F.array_distinct(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), line_hash))
    blank = F.xxhash64(F.lit(""))
    return (docs.select("doc_id", F.xxhash64(site).alias("site"),
                        F.explode(lines).alias("line")).where(F.col("line") != blank))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` and ``home`` of every line found on at least ``min_sites`` distinct sites.

    ``home`` is the smallest document id that has the line.
    """
    spread = staged(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"),
                                  F.min("doc_id").alias("home"))
        .select("line", "home", F.hll_sketch_estimate("sites").alias("n_sites"))
        .where(F.col("n_sites") >= min_sites * (1 - MARGIN)), "spread")
    clear = spread.where(F.col("n_sites") > min_sites * (1 + MARGIN)).select("line", "home")
    near = spread.where(F.col("n_sites") <= min_sites * (1 + MARGIN)).select("line", "home")
    exact = (lines.join(near, "line").groupBy("line", "home", "site").agg(F.lit(1).alias("one"))
             .groupBy("line", "home").agg(F.count("*").alias("n_sites"))
             .where(F.col("n_sites") >= min_sites).select("line", "home"))
    return clear.unionByName(exact)


def sites_needed(docs: DataFrame, site: str = "source") -> int:
    """On how many sites a line of these documents is boilerplate: half of them, from 3 to ``MIN_SITES``."""
    sites = docs.agg(F.count_distinct(F.xxhash64(site))).first()[0]
    return max(3, min(MIN_SITES, (sites + 1) // 2))


def drop_widespread_lines(docs: DataFrame, site: str = "source",
                          min_sites: int | None = None) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Without ``min_sites`` the number of sites decides (``sites_needed``).

    A boilerplate line stays in one document, the one with the smallest id, so
    that no passage vanishes from the corpus.  All rows stay; a text made up of
    boilerplate becomes empty.  Null texts stay null, a null site counts as a
    site of its own, and a null id is never a line's home.  Lines without words
    are left alone.  ``n_chars``, if present, follows the new text.
    """
    lines = text_lines(docs, site)
    min_sites = min_sites or sites_needed(docs, site)
    spread = staged(widespread_lines(lines, min_sites), "widespread")
    drop = (lines.join(spread, "line").where(~F.col("doc_id").eqNullSafe(F.col("home")))
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_drop")))
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda x: ~F.array_contains(F.col("_drop"), line_hash(x)))
    # Rows without such lines keep their text as it is; only the others are taken apart.
    # A merge join at every size: the list of lines to drop grows with the corpus.
    dropped = staged(drop, "dropped-lines").hint("merge")
    joined = (docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
              .withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept)))
    text = F.coalesce(F.array_join("_kept", "\n"), F.col("text"))
    out = {"n_lines": F.coalesce(F.size(parts), F.lit(0)),
           "n_dropped": F.coalesce(F.size(parts) - F.size("_kept"), F.lit(0)), "text": text}
    if "n_chars" in docs.columns:
        out["n_chars"] = F.length(text).cast("long")
    own = [F.col(f"`{c}`") for c in docs.columns if c not in out]
    return joined.select(*own, *[v.alias(k) for k, v in out.items()])


def clean_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the ``documents`` table without lines that many sources share."""
    docs = table(spark, folder, "documents")
    return drop_widespread_lines(docs).select("doc_id", "text", "n_lines", "n_dropped")
