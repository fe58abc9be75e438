"""Recurring-incident summaries: the largest groups of canonical descriptions.

Groups are counted with map-side partial aggregation, so a dominant alert text
leaves every task as one row.  The top groups per priority come from a
ranking window with a limit, which Spark cuts per partition before the
shuffle, and the first ids of each group from another limited window: no
group's records are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.classify import canonical_description, has_noise_phrase
from deskpulse.functions.text import replace_sentinels
from deskpulse.functions.times import format_timestamp

SUMMARY_COLUMNS = ["priority", "rank", "incident_group", "occurrences", "primary_assignee",
                   "first_opened", "latest_closed", "sample_ids", "sample_description"]


def incident_group_summary(records: DataFrame, priorities=("P1", "P2"), top_n: int = 10,
                           n_ids: int = 3) -> DataFrame:
    """Top ``top_n`` incident groups per priority with their details.

    ``records`` are located records (normalised text).  Alert noise is removed,
    the cleaned text is mapped to its canonical description, and for each of
    the largest groups (by non-null ticket numbers, ties by group name) the
    summary gives the commonest assignee (ties to the smaller), first open and
    last close times, the first ``n_ids`` numbers by ``row_id`` and the first
    non-null raw description.

    Counts, times, descriptions and assignees all come from one aggregate per
    (priority, group, assignee), rolled up per group; only the sample ids read
    the records a second time.
    """
    base = records.where(F.col("priority").isin(*priorities)
                         & ~has_noise_phrase("description_clean", normalized=True)).select(
        "row_id", "priority", "number", "assigned_to", "opened_at", "closed_at", "description",
        canonical_description("description_clean", normalized=True).alias("incident_group"))
    keys = ["priority", "incident_group"]
    first_desc = F.min(F.when(F.col("description").isNotNull(),
                              F.struct("row_id", "description")))
    fine = base.groupBy(*keys, "assigned_to").agg(
        F.count("number").alias("_numbers"), F.count(F.lit(1)).alias("_rows"),
        F.min("opened_at").alias("_first"), F.max("closed_at").alias("_last"),
        first_desc.alias("_desc"))
    # Commonest assignee, ties to the smaller name: the minimum of (-rows, name).
    commonest = F.min(F.when(F.col("assigned_to").isNotNull(),
                             F.struct((-F.col("_rows")).alias("r"), F.col("assigned_to").alias("a"))))
    groups = fine.groupBy(*keys).agg(
        F.sum("_numbers").alias("occurrences"), F.min("_first").alias("_first"),
        F.max("_last").alias("_last"), F.min("_desc").alias("_desc"),
        commonest.alias("_common"))
    by_size = Window.partitionBy("priority").orderBy(F.col("occurrences").desc(),
                                                     F.col("incident_group").asc())
    top = groups.withColumn("rank", F.row_number().over(by_size)).where(F.col("rank") <= top_n)

    # First ids of every group by a limited window (at most n_ids rows per group
    # leave each task); the join keeps those of the top groups.
    ids = sample_ids(base, keys, "number", "row_id", n_ids)

    out = top.join(ids, keys, "left")
    return out.select(
        "priority", F.col("rank").cast("int").alias("rank"), "incident_group",
        F.col("occurrences").cast("bigint").alias("occurrences"),
        replace_sentinels(F.coalesce(F.col("_common.a"), F.lit(""))).alias("primary_assignee"),
        format_timestamp("_first").alias("first_opened"),
        format_timestamp("_last").alias("latest_closed"),
        F.coalesce(F.col("sample_ids"), F.lit("")).alias("sample_ids"),
        replace_sentinels(F.coalesce(F.col("_desc.description"), F.lit("")))
        .alias("sample_description"))


def group_mode(df: DataFrame, keys, col: str, default: str = "") -> DataFrame:
    """Per group, the commonest non-null value of ``col`` (ties to the smaller), else ``default``.

    Counts per (group, value) are partial on the map side; the pick is the
    minimum of (-count, value) per group, so no group's rows are gathered.
    """
    counts = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col(col).isNotNull(), F.struct((-F.col("_n")).alias("r"),
                                                        F.col(col).alias("v"))))
    out = counts.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, F.coalesce(F.col("_best.v"), F.lit(default)).alias(col))


def group_span(df: DataFrame, keys, count_col: str = "number", start: str = "opened_at",
               end: str = "closed_at") -> DataFrame:
    """Per group: non-null ``count_col`` values, earliest ``start`` and latest ``end``."""
    return df.groupBy(*keys).agg(F.count(count_col).alias("occurrences"),
                                 F.min(start).alias("first_opened"),
                                 F.max(end).alias("latest_closed"))


def sample_ids(df: DataFrame, keys, col: str = "number", order: str = "row_id", n: int = 3,
               missing: str = "nan") -> DataFrame:
    """Per group, the first ``n`` values of ``col`` by ``order``, joined by ``', '``.

    A ranking window with a limit keeps at most ``n`` rows per group and task
    before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    first = df.select(*keys, order, col).withColumn("_r", F.row_number().over(w)).where(
        F.col("_r") <= n)
    out = first.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct(order, F.coalesce(F.col(col), F.lit(missing)).alias("v")))).alias("_s"))
    return out.select(*keys, F.array_join(F.transform("_s", lambda s: s["v"]), ", ")
                      .alias("sample_ids"))


def first_non_null(df: DataFrame, keys, col: str = "description", order: str = "row_id",
                   default: str = "") -> DataFrame:
    """Per group, the first non-null ``col`` by ``order``, else ``default``."""
    first = F.min(F.when(F.col(col).isNotNull(), F.struct(order, col)))
    out = df.groupBy(*keys).agg(first.alias("_f"))
    return out.select(*keys, F.coalesce(F.col(f"_f.{col}"), F.lit(default)).alias(col))
