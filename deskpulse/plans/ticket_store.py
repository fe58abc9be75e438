"""Ticket tables kept current by deliveries: all records, latest states and histories.

Tables are cut into buckets by ticket number.  A delivery rewrites the buckets
that hold one of its tickets into a new folder and leaves the others where they
are; ``applied`` logs each delivery with its folder and buckets, and the newest
folder of a bucket is the valid one.  The log entry is written last: a delivery
that stopped half-way has changed nothing and can be applied again.  States and
histories are derived from the records of whole buckets, so neither the order of
deliveries nor a repeated one matters.  One delivery is applied at a time;
folders that no bucket uses any more may be deleted between deliveries.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.history import ticket_history
from deskpulse.operators.ingest import distinct_records, latest_ticket_state, typed_tickets

# Tickets with at most so many records can each be gathered in one task.
GATHERED = 10_000

LOG = "seq int, delivery string, folder string, n_buckets int, buckets array<int>"
RECORDS = ("row_id bigint, number string, opened_at timestamp_ntz, created_at timestamp_ntz, priority string, "
           "description string, description_clean string, assignment_group string, assigned_to string, "
           "service string, extracted_at timestamp_ntz")
SCHEMAS = {
    "records": RECORDS,
    "tickets": f"{RECORDS}, versions bigint",
    "ticket_history": "number string, state_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                      "priority string, assignment_group string, assigned_to string",
}


def applied_deliveries(spark: SparkSession, store: str) -> list:
    """The log of a store in the order of application; empty for a new store."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store, "applied")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return []
    return spark.read.schema(LOG).parquet(path.toString()).orderBy("seq").collect()


def _read(spark: SparkSession, store: str, table: str, log: list, buckets=None) -> DataFrame:
    newest = {b: entry.folder for entry in log for b in entry.buckets}
    paths = [os.path.join(store, folder, table, f"bucket={b}") for b, folder in newest.items()
             if buckets is None or b in buckets]
    return spark.read.schema(SCHEMAS[table]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[table])


def read_store(spark: SparkSession, store: str, table: str) -> DataFrame:
    """``records``, ``tickets`` (latest state by number) or ``ticket_history`` as of the last delivery."""
    return _read(spark, store, table, applied_deliveries(spark, store))


def apply_delivery(spark: SparkSession, raw: DataFrame, store: str, delivery: str, n_buckets: int = 64) -> bool:
    """Bring a store up to date with raw ticket rows; False if ``delivery`` was applied before.

    ``n_buckets`` holds for a new store and is kept from then on.  Records without
    a number are left out; those with invalid times stay, with null times.  Every
    record has a ``row_id``, and rows that share one are copies.
    """
    log = applied_deliveries(spark, store)
    if any(entry.delivery == delivery for entry in log):
        return False
    n_buckets = log[0].n_buckets if log else n_buckets
    bucket = F.pmod(F.xxhash64("number"), F.lit(n_buckets)).cast("int").alias("bucket")
    new = typed_tickets(raw).where(F.col("number").isNotNull())
    touched = sorted(row.bucket for row in new.select(bucket).distinct().collect())   # n_buckets at most
    seq = len(log)
    folder = f"delivery-{seq:06}-{uuid.uuid4().hex}"

    def write(table: str, rows: DataFrame) -> None:
        rows.write.partitionBy("bucket").parquet(os.path.join(store, folder, table))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select("*", bucket).hint("rebalance", "bucket")

    if touched:
        rows = _read(spark, store, "records", log, touched).unionByName(new)
        # Only ids and times are grouped by ticket. Each latest record is stored with its ticket's
        # number of versions, so the latest states are read from the buckets without a shuffle.
        latest = latest_ticket_state(rows.select("row_id", "number", "extracted_at")).select("row_id", "versions")
        write("records", placed(distinct_records(rows).join(latest, "row_id", "left")))
        records = spark.read.schema(SCHEMAS["tickets"]).parquet(os.path.join(store, folder, "records"))
        seen = Observation()
        write("tickets", records.where(F.col("versions").isNotNull()).observe(seen, F.max("versions").alias("most")))
        if seen.get["most"] <= GATHERED:
            records = records.repartition("number")   # the only shuffle that the history then needs
        write("ticket_history", placed(ticket_history(records)))
    entry = spark.createDataFrame([(seq, delivery, folder, n_buckets, touched)], LOG)
    entry.coalesce(1).write.mode("append").parquet(os.path.join(store, "applied"))
    return True
