"""Row filters: human-reported tickets, noise removal, surge samples, flagged outliers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.classify import has_noise_phrase, is_automated, mentions_logic_app
from deskpulse.functions.times import parse_timestamp


def human_reported(tickets: DataFrame, priority: str = "P1") -> DataFrame:
    """Tickets of one priority (exact text) whose cleaned text is not a machine alert.

    Null text never matches the alert pattern, so it is kept.
    """
    return tickets.where((F.col("priority") == priority) & ~is_automated("description_clean"))


def exclude_logic_app(tickets: DataFrame) -> DataFrame:
    """Drop workflow-failure noise (``logic.?app``); null text is kept."""
    return tickets.where(~mentions_logic_app("description_clean"))


def exclude_noise_phrases(records: DataFrame) -> DataFrame:
    """Drop located records whose normalised text holds an alert-noise phrase."""
    return records.where(~has_noise_phrase("description_clean", normalized=True))


# Alert storms worth sampling: (label, month as yyyy-MM, case-sensitive raw prefix).
DEFAULT_SURGES = [("2025-04", "2025-04", "Failed LogicApp"), ("2025-10", "2025-10", "PagerDuty")]


def surge_sample(raw_tickets: DataFrame, surges=DEFAULT_SURGES, n: int = 10) -> DataFrame:
    """First ``n`` records by ``row_id`` created in a month with a raw description prefix.

    The prefix test reaches the Parquet scan as a pushed ``StringStartsWith``
    filter.  The per-surge limit is a ranking window with a limit, which Spark
    applies per partition before the shuffle, so even an alert storm moves at
    most ``n`` rows per task.  ``dense_rank`` keeps repeated deliveries of a
    record together; they are collapsed after the limit.
    """
    # One scan: the prefixes reach the Parquet reader as an OR of pushed
    # StringStartsWith filters; each row is then labelled with its surge.
    prefix_hit = reduce(lambda a, b: a | b,
                        [F.col("description").startswith(p) for _, _, p in surges])
    created = parse_timestamp("created_at")
    label = None
    for name, month, prefix in surges:
        start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
        end = start + F.expr("INTERVAL 1 MONTH")
        hit = (F.col("description").startswith(prefix) & (F.col("created_at") >= start)
               & (F.col("created_at") < end))
        label = F.when(hit, F.lit(name)) if label is None else label.when(hit, F.lit(name))
    parts = (raw_tickets.where(prefix_hit)
             .select("row_id", "number", "description", created.alias("created_at"),
                     "description_clean", "service")
             .withColumn("surge", label).where(F.col("surge").isNotNull()))
    by_id = Window.partitionBy("surge").orderBy("row_id")
    first = parts.withColumn("_r", F.dense_rank().over(by_id)).where(F.col("_r") <= n)
    first = first.dropDuplicates(["surge", "row_id"]).drop("_r")
    ranked = first.withColumn("rank", F.row_number().over(by_id))
    return ranked.select("surge", "rank", "row_id", "number", "created_at",
                         "description_clean", "service")


def flagged_outliers(records: DataFrame) -> DataFrame:
    """Located records whose upstream flag is ``true`` ignoring case (no trimming)."""
    return records.where(F.lower(F.col("is_outlier")) == "true").select(
        "row_id", "created_at", "hours")


def filter_priority(tickets: DataFrame, levels) -> DataFrame:
    """Tickets whose priority text is exactly one of ``levels`` (case-sensitive)."""
    levels = [levels] if isinstance(levels, str) else list(levels)
    return tickets.where(F.col("priority").isin(*levels))


def drop_invalid_time(df: DataFrame, col: str = "opened_at") -> DataFrame:
    """Rows whose parsed time is present."""
    return df.where(F.col(col).isNotNull())


def ordered_head(df: DataFrame, by, n: int | None = None) -> DataFrame:
    """Rows sorted by ``by`` (column names or Columns), optionally the first ``n``.

    With ``n`` Spark keeps a per-partition top-n and merges it, never sorting
    the whole input on one task.
    """
    out = df.orderBy(*([by] if isinstance(by, (str,)) else by))
    return out if n is None else out.limit(n)
