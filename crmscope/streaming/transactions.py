"""Streaming clean-lines table: transactions read as a stream of load files, re-deliveries
replaced by transaction_id, upserted into a table split by month.

Each micro-batch keeps the latest version per transaction_id and merges it into the
target with ``operators.merge.merge_latest`` (latest ``ingested_at`` wins). The merge
is published under the micro-batch id, so a batch replayed after a restart is skipped,
and the stream's checkpoint makes the source resume after the last committed batch:
together, each line is applied exactly once. There is no watermark on lines: a
re-delivery or a line loaded long after its transaction still finds and replaces the
stored version, in whatever month that stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmscope.functions.columns import net_revenue, utc_wall_clock
from crmscope.operators.dedup import latest_per_key
from crmscope.operators.merge import merge_latest, read_merged
from crmscope.plans.revenue import LINE_COLUMNS, is_clean

STREAM_COLUMNS = [*LINE_COLUMNS, "transaction_date", "ingested_at"]
STORED_COLUMNS = ("transaction_id bigint, customer_id bigint, fiscal_quarter string, transaction_amount_local double, "
                  "fx_rate_to_usd double, discount_pct double, transaction_date timestamp, ingested_at timestamp")


def read_load_files(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream over Parquet load files dropped into ``landing``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing))


def _month(ts, spark) -> F.Column:
    return F.coalesce(F.date_format(utc_wall_clock(ts, spark), "yyyy-MM"), F.lit("none"))


def upsert_batch(target: str):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = latest_per_key(batch.select(*STREAM_COLUMNS), "transaction_id", "ingested_at") \
            .withColumn("txn_month", _month(F.col("transaction_date"), spark))
        merge_latest(spark, target, rows, "transaction_id", "ingested_at", "txn_month",
                     batch_id=f"batch-{epoch_id}")
    return apply


def start_clean_lines_stream(source: DataFrame, target: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    w = source.select(*STREAM_COLUMNS).writeStream.foreachBatch(upsert_batch(target)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def clean_lines_table(spark: SparkSession, target: str) -> DataFrame:
    """Lines whose latest version is clean, with their net revenue."""
    t = read_merged(spark, target, STORED_COLUMNS)
    return t.where(is_clean()).select("transaction_id", "customer_id", "fiscal_quarter", "transaction_date",
                                      net_revenue().alias("net_revenue_usd"), "ingested_at")
