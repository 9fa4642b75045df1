"""Monthly usage jobs: merging snapshots into one current row per customer and month,
and month-over-month changes of the current snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.functions.columns import utc_wall_clock
from crmscope.operators.dedup import latest_per_key
from crmscope.operators.merge import merge_latest, published_merges, read_merged
from crmscope.session import dataset_tag, output_path
from crmscope.sources.tables import usage_monthly

USAGE_COLUMNS = ["customer_id", "usage_month", "daily_active_users", "monthly_active_users", "sessions",
                 "feature_adoption_pct", "api_calls", "support_tickets", "storage_gb", "reported_at"]
KEYS = ["customer_id", "usage_month"]


def current_usage(df: DataFrame) -> DataFrame:
    """The latest report per (customer, month); a later snapshot wins even with null measures."""
    return latest_per_key(df.select(*USAGE_COLUMNS), KEYS, "reported_at")


def usage_snapshot_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          batch_unit: str = "year") -> DataFrame:
    """Merge the snapshots batch by batch, in reported_at order, into a table split by month.
    Batches are the calendar ``batch_unit`` (year, month or day) of reported_at.

    Each merge is published with its latest report time. A rerun merges what was reported then or
    later, and snapshots without a report time; merging a row twice changes nothing."""
    src = usage_monthly(spark, data_dir, USAGE_COLUMNS)
    fmt = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}[batch_unit]
    src = src.withColumn("_batch", F.date_format(utc_wall_clock("reported_at", spark), fmt))
    root = output_path(spark, "usage", dataset_tag(data_dir), "current_snapshots", out_dir=out_dir)
    merged_to = max((int(m.batch) for m in published_merges(spark, root) if m.batch), default=None)
    if merged_to is not None:
        src = src.where(F.col("reported_at").isNull() | (F.unix_micros("reported_at") >= merged_to))
    batches = src.groupBy("_batch").agg(F.max(F.unix_micros("reported_at")).alias("latest")).orderBy("_batch").collect()
    for b in batches:
        batch = src.where(F.col("_batch").eqNullSafe(b._batch)).drop("_batch")
        merge_latest(spark, root, batch, KEYS, "reported_at", "usage_month", None if b.latest is None else str(b.latest))
    return read_merged(spark, root, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in src.drop("_batch").schema))


def usage_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change against the same customer's row for the calendar month just before.

    An equi-join on (customer, month - 1) instead of a window: a missing month gives
    nulls and nothing carries across gaps, and no customer's rows meet in one task.
    """
    base = current_usage(usage_monthly(spark, data_dir, USAGE_COLUMNS)).select(
        "customer_id", "usage_month", "daily_active_users", "feature_adoption_pct")
    prev = base.select("customer_id", F.add_months("usage_month", 1).alias("usage_month"),
                       F.col("daily_active_users").alias("prev_dau"),
                       F.col("feature_adoption_pct").alias("prev_adoption"))
    j = base.join(prev, KEYS, "left")
    return j.select("customer_id", "usage_month", "daily_active_users", "prev_dau",
                    (F.col("daily_active_users") - F.col("prev_dau")).alias("dau_change"),
                    "feature_adoption_pct", "prev_adoption",
                    (F.col("feature_adoption_pct") - F.col("prev_adoption")).alias("adoption_change"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURRENT = """WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, usage_month ORDER BY reported_at DESC) AS rn
    FROM fact_usage_monthly) t WHERE rn = 1)"""

USAGE_SNAPSHOT_UPSERT_SQL = _CURRENT + "\nSELECT " + ", ".join(USAGE_COLUMNS) + " FROM cur"

USAGE_MONTH_OVER_MONTH_SQL = _CURRENT + """
SELECT c.customer_id, c.usage_month, c.daily_active_users, p.daily_active_users AS prev_dau,
       c.daily_active_users - p.daily_active_users AS dau_change, c.feature_adoption_pct,
       p.feature_adoption_pct AS prev_adoption, c.feature_adoption_pct - p.feature_adoption_pct AS adoption_change
FROM cur c LEFT JOIN cur p ON p.customer_id = c.customer_id
  AND p.usage_month = CAST(c.usage_month - INTERVAL 1 MONTH AS DATE)"""
