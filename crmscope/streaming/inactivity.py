"""Streaming alerts for customers who have gone quiet.

The job keeps no events, only each customer's active spans: runs of events with less than the quiet
period between neighbours. Spans of old and new events join to the same spans as all events together,
in whatever order and however often they arrive. So a late event shortens, splits or withdraws an alert,
and a repeated event or batch changes nothing. An alert is a gap between two spans, or after the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmscope.operators.merge import current_rows, part_name, published_merges, read_merged, replace_parts
from crmscope.session import ensure_checkpoint_dir

EVENT_COLUMNS = ["customer_id", "event_ts"]
SPANS = "customer_id bigint, active_from timestamp, active_to timestamp"
QUIET_DAYS = 90
DAY = 86_400_000_000  # microseconds
PARTS = 64


def _gap(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def active_spans(spans: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Spans of each customer joined where less than the quiet period lies between them."""
    before = Window.partitionBy("customer_id").orderBy("active_from", "active_to").rowsBetween(Window.unboundedPreceding, -1)
    upto = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.coalesce(_gap(F.max("active_to").over(before), F.col("active_from")) >= quiet_days * DAY, F.lit(True))
    return spans.select(*[c.split()[0] for c in SPANS.split(", ")], starts.alias("starts")) \
        .withColumn("span", F.count_if("starts").over(upto)).groupBy("customer_id", "span") \
        .agg(F.min("active_from").alias("active_from"), F.max("active_to").alias("active_to")).drop("span")


def update_batch(target: str, quiet_days: int = QUIET_DAYS):
    """Joins the events of a batch into the stored spans; ``quiet_days`` is at least 1."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        merges = published_merges(spark, target)
        if any(m.batch == f"batch-{epoch_id}" for m in merges):
            return
        ensure_checkpoint_dir(spark)
        # The events of one day are one span, combined before the shuffle: a busy customer is a row per day.
        part = part_name(F.pmod(F.xxhash64("customer_id"), F.lit(PARTS)))
        days = batch.where("customer_id IS NOT NULL AND event_ts IS NOT NULL") \
            .groupBy("customer_id", F.floor(F.unix_micros("event_ts") / DAY)) \
            .agg(F.min("event_ts").alias("active_from"), F.max("event_ts").alias("active_to")) \
            .select("customer_id", "active_from", "active_to", part.alias("part")).checkpoint()
        parts = {r.part for r in days.select("part").distinct().collect()}
        if parts:
            stored = current_rows(spark, f"{target}/rows", SPANS, merges).where(F.col("part").isin(sorted(parts)))
            spans = active_spans(stored.unionByName(days), quiet_days)
            replace_parts(spark, target, spans.withColumn("part", part), parts, f"batch-{epoch_id}")
    return apply


def start_inactivity_stream(source: DataFrame, target: str, checkpoint: str, quiet_days: int = QUIET_DAYS,
                            available_now: bool = True) -> StreamingQuery:
    w = source.select(*EVENT_COLUMNS).writeStream.foreachBatch(update_batch(target, quiet_days)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def inactivity_alerts(spark: SparkSession, target: str, as_of: str = "2025-01-01 00:00:00+00:00",
                      quiet_days: int = QUIET_DAYS) -> DataFrame:
    """The alerts as known at ``as_of``: later events count as not yet seen.

    ``quiet_days`` is that of the stream or more. ``resumed_at`` is null while the customer is still quiet.
    """
    now = F.lit(as_of).cast("timestamp")
    following = F.lead("active_from").over(Window.partitionBy("customer_id").orderBy("active_from"))
    spans = read_merged(spark, target, SPANS).where(F.col("active_from") < now).withColumn("resumed_at", following)
    gap = _gap(F.col("active_to"), F.coalesce("resumed_at", now))
    return spans.where(gap >= quiet_days * DAY).select(
        "customer_id", F.col("active_to").alias("quiet_since"), "resumed_at", F.floor(gap / DAY).cast("int").alias("quiet_days"))
