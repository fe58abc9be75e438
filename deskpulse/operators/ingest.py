"""Typing, de-duplication, quarantine, upsert and validation of ticket extracts.

Rows repeating a ``row_id`` are whole-row copies of one record (a block
delivered twice), so de-duplication shuffles on ``row_id`` alone, carrying only
the columns a caller keeps (Catalyst prunes the rest).  On identical copies a
row filter gives the same answer before or after the de-duplication; cheap
filters go before it to shrink the shuffle, while a filter on a parsed time
goes after it so the parse runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import rules
from deskpulse.functions.durations import duration_hours
from deskpulse.functions.text import is_blank, normalize_text
from deskpulse.functions.times import parse_timestamp

TICKET_COLUMNS = ["row_id", "number", "opened_at", "created_at", "priority", "description",
                  "description_clean", "assignment_group", "assigned_to", "service",
                  "extracted_at"]

LOCATED_COLUMNS = ["row_id", "number", "opened_at", "closed_at", "created_at", "priority",
                   "description", "description_clean", "assignment_group", "assigned_to",
                   "region", "duration_sec", "hours", "business_duration", "is_outlier"]


def distinct_records(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per record: rows repeating ``key`` are copies."""
    return df.dropDuplicates([key])


def typed_tickets(raw: DataFrame, **tags: Column) -> DataFrame:
    """Raw ticket rows with ``opened_at`` and ``created_at`` parsed (no row dropped), and ``tags`` as columns."""
    return raw.select(
        "row_id", "number",
        parse_timestamp("opened_at").alias("opened_at"),
        parse_timestamp("created_at").alias("created_at"),
        "priority", "description", "description_clean", "assignment_group",
        "assigned_to", "service", F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        *[tag.alias(name) for name, tag in tags.items()])


def ingest_tickets(raw: DataFrame, **tags: Column) -> DataFrame:
    """Ingested tickets: one row per record with a valid open time, times typed.

    Every other column is copied unchanged; records sharing a ``number`` stay
    separate rows.  ``tags`` are further columns, taken from the raw rows before
    copies are removed: where a job needs a text only for its tags, the text
    itself is then never shuffled.
    """
    # The open-time filter sits above the de-duplication on purpose: there it
    # reads the parsed column, while below it Catalyst would inline the parse
    # into the filter and evaluate it twice per row.  Invalid rows are rare, so
    # carrying them through the shuffle costs less than parsing twice.
    typed = distinct_records(typed_tickets(raw, **tags))
    return typed.where(F.col("opened_at").isNotNull()).select(*TICKET_COLUMNS, *tags)


def rejected_ticket_rows(raw: DataFrame) -> DataFrame:
    """Quarantine of the ticket load: records whose open time fails the time rule."""
    # Copies are alike, so the few invalid rows are picked first and only they are shuffled.
    bad = distinct_records(raw.where(parse_timestamp("opened_at").isNull()).select(
        "row_id", "number", F.col("opened_at").alias("opened_at_raw"))).withColumn(
        "reason", F.when(is_blank("opened_at_raw"), F.lit("missing")).otherwise(F.lit("invalid")))
    return bad.select("row_id", "number", "opened_at_raw", "reason")


def ingest_located(raw: DataFrame, null_token: str | None = rules.NULL_TOKEN, **tags: Column) -> DataFrame:
    """Located records: normalised region, priority and cleaned text; typed times; hours.

    No record is dropped.  ``region``, ``priority`` and ``description_clean``
    are stripped and upper-cased, with null read as ``NAN``.  An extract without
    the seconds column takes its hours from the business-duration text.
    ``tags`` are further columns, taken from the normalised rows before copies
    are removed, so a text that a job needs for its tags only is never shuffled.
    """
    seconds = (F.col("duration_sec") if "duration_sec" in raw.columns else F.lit(None)).cast("double")
    out = raw.select(
        "row_id", "number",
        parse_timestamp("opened_at").alias("opened_at"),
        parse_timestamp("closed_at").alias("closed_at"),
        parse_timestamp("created_at").alias("created_at"),
        normalize_text("priority", null_token).alias("priority"),
        "description",
        normalize_text("description_clean", null_token).alias("description_clean"),
        "assignment_group", "assigned_to",
        normalize_text("region", null_token).alias("region"),
        seconds.alias("duration_sec"), duration_hours(raw).alias("hours"),
        "business_duration", "is_outlier")
    return distinct_records(out.withColumns(tags)).select(*LOCATED_COLUMNS, *tags)


def latest_ticket_state(records: DataFrame) -> DataFrame:
    """Each ticket number's latest exported state, with the columns of ``records``.

    ``records`` holds typed ticket rows, possibly from several deliveries and
    possibly repeating rows.  One row per non-null number: the record with the
    latest ``extracted_at`` and then the greatest ``row_id``; ``versions``
    counts its distinct row_ids.  The aggregate is partial on the map side, so
    a number with very many versions still leaves each task as one row.
    """
    recs = distinct_records(records.where(F.col("number").isNotNull()))
    payload = [c for c in records.columns if c not in ("extracted_at", "row_id", "number")]
    latest = F.max(F.struct("extracted_at", "row_id", *payload)).alias("latest")
    agg = recs.groupBy("number").agg(latest, F.count(F.lit(1)).alias("versions"))
    return agg.select(
        F.col("latest.row_id").alias("row_id"), "number",
        *[F.col(f"latest.{c}").alias(c) for c in payload],
        F.col("latest.extracted_at").alias("extracted_at"), "versions")


def merge_ticket_extracts(*deliveries: DataFrame) -> DataFrame:
    """Upsert raw deliveries by ticket number into each ticket's latest state.

    Times follow the time rule but records with invalid times are kept.  The
    result does not depend on delivery order, and a delivery applied twice
    changes nothing, since records are keyed by ``row_id`` before merging.
    """
    union = None
    for d in deliveries:
        t = typed_tickets(d)
        union = t if union is None else union.unionByName(t)
    return latest_ticket_state(union).select(*TICKET_COLUMNS, "versions")


def ticket_extract_checks(raw: DataFrame) -> DataFrame:
    """One-row validation summary of a raw ticket extract.

    Counts rows, distinct records, repeated deliveries, missing numbers,
    re-exported numbers, missing or invalid open times, invalid creation times
    and odd priorities.  One aggregation keyed by ``row_id`` (which also counts
    the copies), one keyed by ``number`` and a final one-row roll-up, all in a
    single branch and partial on the map side.
    """
    # Flags are computed in a projection (inside generated code); the
    # aggregate per record then only picks plain columns.
    flags = raw.select(
        "row_id", "number",
        is_blank("opened_at").alias("missing_opened"),
        (~is_blank("opened_at") & parse_timestamp("opened_at").isNull()).alias("invalid_opened"),
        (~is_blank("created_at") & parse_timestamp("created_at").isNull()).alias("invalid_created"),
        (F.col("priority").isNull() | ~F.col("priority").isin(*rules.PRIORITIES)).alias("odd_priority"))
    per_record = flags.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("number", "missing_opened", "invalid_opened",
                                        "invalid_created", "odd_priority")])
    # Roll the records up per number, then over numbers: one branch, so the
    # extract is read once.  The null number is a group of its own.
    flags = ["missing_opened", "invalid_opened", "invalid_created", "odd_priority"]
    per_number = per_record.groupBy("number").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("ids"),
        *[F.count_if(f).alias(f) for f in flags])
    out = per_number.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("ids"), F.lit(0)).cast("bigint").alias("distinct_records"),
        F.coalesce(F.sum(F.when(F.col("number").isNull(), F.col("ids"))), F.lit(0))
        .cast("bigint").alias("null_numbers"),
        F.count_if(F.col("number").isNotNull() & (F.col("ids") >= 2)).alias("reexported_numbers"),
        *[F.coalesce(F.sum(f), F.lit(0)).cast("bigint").alias(f) for f in flags])
    return out.select(
        "records", "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("repeated_rows"),
        "null_numbers", "reexported_numbers", "missing_opened", "invalid_opened",
        "invalid_created", "odd_priority")


def located_extract_checks(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """One-row validation summary of a raw located extract against the region dimension."""
    from deskpulse.operators.location import flag_located

    flags = raw.select(
        "row_id", normalize_text("region").alias("region"),
        (~is_blank("opened_at") & parse_timestamp("opened_at").isNull()).alias("invalid_opened"),
        (~is_blank("closed_at") & parse_timestamp("closed_at").isNull()).alias("invalid_closed"),
        is_blank("closed_at").alias("open_ticket"),
        F.col("duration_sec").isNull().alias("missing_duration"),
        (F.col("is_outlier").isNull()
         | ~F.lower(F.col("is_outlier")).isin("true", "false")).alias("odd_flag"))
    per_record = flags.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("region", "invalid_opened", "invalid_closed",
                                        "open_ticket", "missing_duration", "odd_flag")])
    recs = flag_located(per_record, regions)
    return recs.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(~F.col("located")).alias("unlocated"),
        F.count_if("invalid_opened").alias("invalid_opened"),
        F.count_if("invalid_closed").alias("invalid_closed"),
        F.count_if("open_ticket").alias("open_tickets"),
        F.count_if("missing_duration").alias("missing_duration"),
        F.count_if("odd_flag").alias("odd_flag"))
