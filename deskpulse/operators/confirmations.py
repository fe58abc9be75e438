"""Alerts confirmed by people: which machine alerts a person's report soon followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confirmed_alerts(tickets: DataFrame, minutes: int = 60) -> DataFrame:
    """Per service, its machine alerts and those that a report followed within ``minutes``.

    ``tickets`` has ``service``, ``opened_at`` and ``automated``; rows without a
    service or time are left out.  ``lead_minutes`` is the mean time from a
    confirmed alert to the first report at or after it.

    Time is cut into slots of ``minutes``.  A report in reach of an alert lies in
    the alert's slot or in the next one, of which only the first report matters;
    that one is copied back a slot.  Each slot is then searched on its own, so a
    busy service is spread over many tasks.
    """
    seconds = F.unix_timestamp(F.col("opened_at").cast("timestamp"))
    times = (tickets.where(F.col("service").isNotNull() & F.col("opened_at").isNotNull())
             .select("service", "automated", seconds.alias("at"))
             .groupBy("service", F.floor(F.col("at") / (60 * minutes)).alias("slot"), "at")
             .agg(F.count_if("automated").alias("alerts"), F.count_if(~F.col("automated")).alias("reports")))
    report = F.when(F.col("reports") > 0, F.col("at"))
    first = (times.where(F.col("reports") > 0).groupBy("service", "slot").agg(F.min("at").alias("at"))
             .select("service", (F.col("slot") - 1).alias("slot"), "at", F.lit(0).alias("alerts"),
                     F.lit(1).alias("reports")))
    following = (Window.partitionBy("service", "slot").orderBy("at")
                 .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    lead = F.min(report).over(following) - F.col("at")
    found = (times.unionByName(first).withColumn("lead", lead).where(F.col("alerts") > 0)
             .withColumn("lead", F.when(F.col("lead") <= 60 * minutes, F.col("lead"))))
    confirmed = F.coalesce(F.sum(F.when(F.col("lead").isNotNull(), F.col("alerts"))), F.lit(0))
    return (found.groupBy("service")
            .agg(F.sum("alerts").alias("alerts"), confirmed.alias("confirmed"),
                 F.sum(F.col("lead") * F.col("alerts")).alias("total"))
            .select("service", "alerts", "confirmed", (100 * F.col("confirmed") / F.col("alerts")).alias("confirmed_pct"),
                    F.try_divide(F.col("total") / 60, F.col("confirmed")).alias("lead_minutes")))
