"""Workload: monthly volume, source split, rankings of teams, resolvers and services.

Everything aggregates first (partial on the map side, so a hot team or alert
text never lands whole in one task) and ranks afterwards over one row per
label.  Top-k uses ``orderBy().limit()``, which Spark runs as a per-partition
top-k merged at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.classify import automated_flag, workflow_flag
from deskpulse.functions.times import calendar_keys


def value_counts(df: DataFrame, col: str, n: str = "n") -> DataFrame:
    """Records per non-null value of ``col`` (exact text)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(n))


def top_k(counts: DataFrame, label: str, k: int, n: str = "n", rank: str = "rank") -> DataFrame:
    """The ``k`` labels with most records; ties go to the smaller label."""
    head = counts.orderBy(F.col(n).desc(), F.col(label).asc()).limit(k)
    w = Window.orderBy(F.col(n).desc(), F.col(label).asc())
    return head.withColumn(rank, F.row_number().over(w))


def top_assignment_groups(tickets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest assignment groups."""
    return top_k(value_counts(tickets, "assignment_group"), "assignment_group", k).select(
        "rank", "assignment_group", "n")


def monthly_volume(tickets: DataFrame) -> DataFrame:
    """Sparse monthly counts of series ``all`` and ``human_p1`` (one shuffle)."""
    month = calendar_keys("opened_at")["month_year"]
    human = (F.col("priority") == "P1") & ~automated_flag(tickets)
    per_month = tickets.groupBy(month.alias("month_year")).agg(
        F.count(F.lit(1)).alias("all"), F.count_if(human).alias("human_p1"))
    stacked = per_month.select(
        "month_year",
        F.explode(F.array(
            F.struct(F.lit("all").alias("series"), F.col("all").alias("n")),
            F.struct(F.lit("human_p1").alias("series"), F.col("human_p1").alias("n")))).alias("s"))
    return stacked.select("s.series", "month_year", "s.n").where(F.col("n") > 0)


def monthly_volume_by(tickets: DataFrame, keys) -> DataFrame:
    """Sparse monthly counts per key (null keys form their own group)."""
    month = calendar_keys("opened_at")["month_year"]
    return tickets.groupBy(*keys, month.alias("month_year")).agg(F.count(F.lit(1)).alias("n"))


def source_by_month(tickets: DataFrame, priority: str = "P1") -> DataFrame:
    """Monthly counts of one priority split into machine alerts and human reports."""
    month = calendar_keys("opened_at")["month_year"]
    auto = automated_flag(tickets)
    out = tickets.where(F.col("priority") == priority).groupBy(month.alias("month_year")).agg(
        F.count_if(auto).alias("automated"), F.count_if(~auto).alias("human_reported"))
    return out.withColumn("total", F.col("automated") + F.col("human_reported"))


def source_split_by(tickets: DataFrame, key: str = "service") -> DataFrame:
    """Per non-null key: alert and human counts and the alert share in percent."""
    auto = automated_flag(tickets)
    out = tickets.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_if(auto).alias("automated"), F.count_if(~auto).alias("human_reported"))
    total = F.col("automated") + F.col("human_reported")
    return out.select(key, "automated", "human_reported", total.alias("total"),
                      (F.lit(100.0) * F.col("automated") / total).alias("automated_pct"))


def _resolver_counts(tickets: DataFrame, priority: str) -> DataFrame:
    p = tickets.where((F.col("priority") == priority) & F.col("assigned_to").isNotNull())
    return p.groupBy("assigned_to").agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(~workflow_flag(tickets)).alias("after"))


def _ranked_resolvers(tickets: DataFrame, priority: str) -> DataFrame:
    """Per resolver: counts before and after noise removal and the rank in each list.

    Both rankings are windows over one row per resolver, in one branch, so the
    tickets are read once.
    """
    counts = _resolver_counts(tickets, priority)
    by_before = Window.orderBy(F.col("before").desc(), F.col("assigned_to").asc())
    by_after = Window.orderBy(F.col("after").desc(), F.col("assigned_to").asc())
    return counts.select(
        "assigned_to", "before", "after",
        F.row_number().over(by_before).alias("rank_before"),
        F.when(F.col("after") > 0, F.row_number().over(by_after)).alias("rank_after"))


def top_resolvers(tickets: DataFrame, k: int = 3, priority: str = "P1") -> DataFrame:
    """Busiest resolvers of one priority before and after removing workflow noise."""
    ranked = _ranked_resolvers(tickets, priority)
    stages = F.explode(F.array(
        F.struct(F.lit("before").alias("stage"), F.col("rank_before").alias("rank"),
                 F.col("before").alias("n")),
        F.struct(F.lit("after").alias("stage"), F.col("rank_after").alias("rank"),
                 F.col("after").alias("n"))))
    out = ranked.select("assigned_to", stages.alias("s")).where(F.col("s.rank") <= k)
    return out.select("s.stage", F.col("s.rank").cast("int").alias("rank"), "assigned_to", "s.n")


def resolver_before_after(tickets: DataFrame, k: int = 3, priority: str = "P1") -> DataFrame:
    """Top resolvers before noise removal with their counts after it.

    ``after`` is the count in the after-removal top-k list, 0 for a resolver who
    dropped out of it; ``after_actual`` is the true count after removal.
    """
    ranked = _ranked_resolvers(tickets, priority).where(F.col("rank_before") <= k)
    in_after = F.col("rank_after").isNotNull() & (F.col("rank_after") <= k)
    return ranked.select(
        F.col("rank_before").cast("int").alias("rank"), F.col("assigned_to").alias("name"),
        F.col("before"), F.when(in_after, F.col("after")).otherwise(F.lit(0)).alias("after"),
        F.col("after").alias("after_actual"))


def noise_removal_totals(tickets: DataFrame, priority: str = "P1") -> DataFrame:
    """Records of one priority before and after workflow-noise removal."""
    out = tickets.where(F.col("priority") == priority).agg(
        F.count(F.lit(1)).alias("total_before"),
        F.count_if(~workflow_flag(tickets)).alias("total_after"))
    return out.withColumn("removed", F.col("total_before") - F.col("total_after"))


def dashboard_kpis(tickets: DataFrame) -> DataFrame:
    """Headline figures: totals by priority, human P1 and the busiest group.

    One aggregation per assignment group (null included) feeds both the totals
    and the busiest group, so the tickets are read and de-duplicated once.
    """
    per_group = tickets.groupBy("assignment_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("priority") == "P1").alias("p1"),
        F.count_if(F.col("priority") == "P2").alias("p2"),
        F.count_if((F.col("priority") == "P1") & ~automated_flag(tickets)).alias("human_p1"))
    # Rank groups in the same branch (null groups last), so the aggregate is
    # computed once; the window sorts one row per group, not tickets.
    order = Window.orderBy(F.col("assignment_group").isNull(), F.col("n").desc(),
                           F.col("assignment_group").asc())
    ranked = per_group.withColumn("_r", F.row_number().over(order))
    return ranked.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
          for c, name in (("n", "total"), ("p1", "p1"), ("p2", "p2"), ("human_p1", "human_p1"))],
        F.max(F.when(F.col("_r") == 1, F.col("assignment_group"))).alias("top_group"))


def pareto(counts: DataFrame, label: str, n: str = "n") -> DataFrame:
    """Counts in descending order with the cumulative share of the grand total.

    Runs over one row per label (services, teams), whose number is set by the
    attribute's cardinality rather than by ticket volume.
    """
    order = Window.orderBy(F.col(n).desc(), F.col(label).asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    out = counts.select(
        label, n, F.row_number().over(order).alias("rank"),
        F.sum(n).over(running).alias("_cum"), F.sum(n).over(everything).alias("_total"))
    return out.select(label, n, "rank",
                      (F.lit(100.0) * F.col("_cum") / F.col("_total")).alias("cum_pct"))


def service_pareto(tickets: DataFrame, col: str = "service") -> DataFrame:
    """Pareto table of non-null services."""
    return pareto(value_counts(tickets, col), col)


def pareto_head(table: DataFrame, label: str = "service", k: int = 15,
                threshold: float = 80.0) -> DataFrame:
    """First ``k`` Pareto rows, flagging ranks up to the first reaching ``threshold``."""
    head = table.where(F.col("rank") <= k)
    whole = Window.partitionBy()
    first_reach = F.min(F.when(F.col("cum_pct") >= threshold, F.col("rank"))).over(whole)
    within = first_reach.isNull() | (F.col("rank") <= first_reach)
    return head.select("rank", label, "n", "cum_pct", within.alias("within_80"))
