"""Streaming daily activity per customer from the engagement log.

Each micro-batch keeps one copy per event_id and merges it into an event table
split by activity month (a re-delivered event replaces its stored copy instead
of adding to it). The daily figures of the months the batch touched are then
recomputed from the stored events of those months and replace them. Distinct counts (users, sessions) therefore stay exact however the events
of a day are spread over batches, late events update their own day, and a replayed
batch rewrites the same figures: each event counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmscope.functions.columns import norm_key, utc_date, utc_wall_clock
from crmscope.operators.dedup import latest_per_key
from crmscope.operators.merge import (columns_of, current_rows, merge_latest, part_name, published_merges, read_merged,
                                      replace_parts)

EVENT_COLUMNS = ["event_id", "customer_id", "user_ref", "session_ref", "event_ts", "event_type",
                 "duration_sec", "ingested_at"]


def daily_activity(events: DataFrame) -> DataFrame:
    """Daily figures of events stored once per event_id (so plain counts are distinct counts)."""
    return events.groupBy("customer_id", "activity_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_ref").alias("active_users"),
        F.count_distinct("session_ref").alias("sessions"),
        F.count_if(norm_key("event_type") == "login").alias("logins"),
        F.coalesce(F.sum("duration_sec"), F.lit(0.0)).alias("duration_sec"))


def update_batch(events_target: str, daily_target: str):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = latest_per_key(batch.select(*EVENT_COLUMNS).where(F.col("customer_id").isNotNull()),
                              "event_id", "ingested_at") \
            .withColumn("activity_date", utc_date("event_ts", spark)) \
            .withColumn("activity_month", F.date_format(utc_wall_clock("event_ts", spark), "yyyy-MM"))
        # The months that re-delivered events have left are among the changed ones.
        months = merge_latest(spark, events_target, rows, "event_id", "ingested_at", "activity_month", batch_id=f"batch-{epoch_id}")
        if not months or any(m.batch == f"batch-{epoch_id}" for m in published_merges(spark, daily_target)):
            return
        stored = current_rows(spark, f"{events_target}/rows", columns_of(rows), published_merges(spark, events_target))
        daily = daily_activity(stored.where(F.col("part").isin(sorted(months))))
        part = part_name(F.date_format("activity_date", "yyyy-MM"))
        replace_parts(spark, daily_target, daily.withColumn("part", part), months, f"batch-{epoch_id}")
    return apply


def start_daily_activity_stream(source: DataFrame, events_target: str, daily_target: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = source.select(*EVENT_COLUMNS).writeStream.foreachBatch(update_batch(events_target, daily_target)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def daily_activity_table(spark: SparkSession, daily_target: str) -> DataFrame:
    return read_merged(spark, daily_target, "customer_id bigint, activity_date date, events bigint, active_users bigint, "
                                            "sessions bigint, logins bigint, duration_sec double")
