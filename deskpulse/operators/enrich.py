"""Enrichment of ingested tickets with calendar keys and rule-based tags."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskpulse.functions.classify import (canonical_description, tag_building, tag_issue_group,
                                          tag_issue_type, tag_source)
from deskpulse.functions.times import calendar_keys

PREPARED_COLUMNS = ["row_id", "number", "opened_at", "priority", "description",
                    "description_clean", "assignment_group", "assigned_to", "service",
                    "month_year", "month_num", "building", "issue_type"]


def prepare_incidents(tickets: DataFrame, buildings=None, issue_types=None) -> DataFrame:
    """Ingested tickets plus ``month_year``, ``month_num``, ``building`` and ``issue_type``."""
    keys = calendar_keys("opened_at")
    return tickets.select(
        "row_id", "number", "opened_at", "priority", "description", "description_clean",
        "assignment_group", "assigned_to", "service",
        keys["month_year"].alias("month_year"), keys["month_num"].alias("month_num"),
        tag_building("description_clean", buildings).alias("building"),
        tag_issue_type("description_clean", issue_types).alias("issue_type"))


def classify_tickets(tickets: DataFrame) -> DataFrame:
    """Alert/human source and fine issue group of each ticket."""
    return tickets.select("row_id", tag_source("description_clean").alias("source"),
                          tag_issue_group("description_clean").alias("issue_group"))


def canonical_descriptions(tickets: DataFrame) -> DataFrame:
    """Canonical incident description of each ticket's cleaned text."""
    return tickets.select("row_id", canonical_description("description_clean").alias("canonical"))
