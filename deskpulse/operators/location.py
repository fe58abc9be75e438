"""Location analysis: the region dimension, the located/unlocated split,
region and issue-group priority matrices, and building hotspots.

The region dimension comes from the building list, a few dozen rows, so it is
broadcast (behind a row-count check) and every split is a map-side hash
probe: the ticket side is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import rules
from deskpulse.functions.classify import has_noise_phrase, is_automated, tag_issue_group
from deskpulse.functions.text import normalize_text
from deskpulse.operators.common import rank_by_count, sized_broadcast

MATRIX_PRIORITIES = ["P1", "P2"]


def building_regions(buildings: DataFrame, null_token: str | None = rules.NULL_TOKEN) -> DataFrame:
    """Distinct normalised campus regions of the building list (blank kept)."""
    return buildings.select(normalize_text("region", null_token).alias("region")).distinct()


def region_dimension(regions: DataFrame) -> DataFrame:
    """The region dimension ready to join: distinct regions, broadcast after a size check.

    The check runs once; passing the result to several operators reuses it.
    """
    if getattr(regions, "_size_checked", False):
        return regions
    dim = sized_broadcast(regions.select("region").distinct())
    dim._size_checked = True
    return dim


_dimension = region_dimension


def flag_located(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``located``: the record's normalised region is in the dimension."""
    dim = _dimension(regions).withColumn("located", F.lit(True))
    out = records.join(dim, "region", "left")
    return out.withColumn("located", F.coalesce(F.col("located"), F.lit(False)))


def located_incidents(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Records whose normalised region appears in the dimension."""
    return records.join(_dimension(regions), "region", "left_semi")


def unlocated_incidents(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Issue-based records: the exact complement of :func:`located_incidents`."""
    return records.join(_dimension(regions), "region", "left_anti")


def location_split_counts(records: DataFrame, regions: DataFrame) -> DataFrame:
    """One row: sizes of the located and unlocated halves."""
    flagged = flag_located(records.select("region"), regions)
    return flagged.agg(F.count_if("located").alias("located"),
                       F.count_if(~F.col("located")).alias("unlocated"))


def _top_regions(located: DataFrame, k: int) -> DataFrame:
    counts = located.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("priority") == "P1").alias("p1"),
        F.count_if(F.col("priority") == "P2").alias("p2"))
    return rank_by_count(counts, "region").where(F.col("rank") <= k)


def rows_in_top_regions(records: DataFrame, regions: DataFrame, k: int = 10,
                        priorities=MATRIX_PRIORITIES) -> DataFrame:
    """Located P1/P2 records of the ``k`` regions with most such records."""
    located = located_incidents(records.where(F.col("priority").isin(*priorities)), regions)
    top = F.broadcast(_top_regions(located, k).select("region"))  # at most k rows
    return located.join(top, "region", "left_semi")


def location_priority_matrix(records: DataFrame, regions: DataFrame, k: int = 10,
                             priorities=MATRIX_PRIORITIES) -> DataFrame:
    """P1 and P2 counts of the ``k`` regions with most P1/P2 located records."""
    located = located_incidents(
        records.select("region", "priority").where(F.col("priority").isin(*priorities)), regions)
    top = _top_regions(located, k)
    return top.select("region", "p1", "p2", (F.col("p1") + F.col("p2")).alias("total"))


def issue_group(c="description_clean") -> Column:
    """The fine issue group of a normalised text; null for alert noise."""
    return F.when(~has_noise_phrase(c, normalized=True), tag_issue_group(c, normalized=True))


def with_issue_group(records: DataFrame) -> DataFrame:
    """Located records with the :func:`issue_group` of their text."""
    return records.withColumn("issue_group", issue_group())


def issue_priority_matrix(records: DataFrame, regions: DataFrame,
                          priorities=MATRIX_PRIORITIES) -> DataFrame:
    """P1/P2 counts per fine issue group of unlocated records, alert noise removed.

    Records may come with their ``issue_group`` (:func:`with_issue_group`) instead of their text.
    """
    tagged = records if "issue_group" in records.columns else with_issue_group(records)
    base = tagged.select("region", "priority", "issue_group").where(
        F.col("priority").isin(*priorities) & F.col("issue_group").isNotNull())
    grouped = unlocated_incidents(base, regions).groupBy("issue_group").agg(
        F.count_if(F.col("priority") == "P1").alias("p1"),
        F.count_if(F.col("priority") == "P2").alias("p2"))
    return grouped.select("issue_group", "p1", "p2", (F.col("p1") + F.col("p2")).alias("total"))


HOTSPOT_COLUMNS = [("network_wifi", "Network/Wi-Fi"), ("cloud_server", "Cloud/Server"),
                   ("security_account", "Security/Account"),
                   ("general_technical", "General Technical")]


def hotspot_matrix(prepared: DataFrame, priority: str = "P1") -> DataFrame:
    """Building by issue-type counts of human-reported tickets of one priority.

    The pivot columns are fixed, so the schema never depends on the data.
    """
    base = prepared.where((F.col("priority") == priority)
                          & ~is_automated("description_clean")
                          & (F.col("building") != rules.DEFAULT_BUILDING))
    return base.groupBy("building").agg(
        *[F.count_if(F.col("issue_type") == label).alias(name) for name, label in HOTSPOT_COLUMNS])
