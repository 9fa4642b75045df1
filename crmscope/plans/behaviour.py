"""Behaviour of each labelled customer as it was known at a given time.

A model must not learn from facts that arrived later than its prediction. So every fact table is cut
at ``as_of`` by load time first; only then is the latest version of each fact chosen. A correction
that was loaded afterwards can't hide the version that was known at the time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.functions.columns import net_revenue, sum_or_zero
from crmscope.operators.dedup import latest_per_key
from crmscope.plans.churn import ENGAGEMENT_NUMERIC, ENGAGEMENT_TEXT, with_engagement
from crmscope.plans.customers import current
from crmscope.plans.engagement import DEFAULT_AS_OF
from crmscope.session import dataset_tag, output_path
from crmscope.sources.sinks import write_table
from crmscope.sources.tables import engagement_events, transactions, usage_monthly


def known_at(df: DataFrame, as_of: datetime, loaded: str, keys: str | list[str]) -> DataFrame:
    """The latest version of each fact among those loaded before ``as_of``."""
    return latest_per_key(df.where(F.col(loaded) < F.lit(as_of)), keys, loaded)


def months_before(as_of: datetime, months: int) -> Column:
    return F.lit(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))


def event_counts(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Distinct events of the last 90 days. Deliveries of an event are copies, so none has to be chosen."""
    events = engagement_events(spark, data_dir, ["event_id", "customer_id", "event_ts", "ingested_at"]).where(
        (F.col("ingested_at") < F.lit(as_of)) & (F.col("event_ts") < F.lit(as_of))
        & (F.col("event_ts") >= F.lit(as_of) - F.expr("INTERVAL 90 DAYS")))
    return events.select("event_id", "customer_id").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("events_90d"))


def usage_figures(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    columns = ["customer_id", "usage_month", "support_tickets", "daily_active_users", "reported_at"]
    month = F.col("usage_month").cast("timestamp")
    usage = usage_monthly(spark, data_dir, columns).where((month >= months_before(as_of, 12)) & (month < F.lit(as_of)))
    return known_at(usage, as_of, "reported_at", ["customer_id", "usage_month"]).groupBy("customer_id").agg(
        F.sum("support_tickets").alias("tickets_12m"), F.avg("daily_active_users").alias("dau_12m"))


def purchase_figures(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    columns = ["transaction_id", "customer_id", "transaction_date", "transaction_amount_local", "fx_rate_to_usd", "discount_pct", "ingested_at"]
    at = F.col("transaction_date")
    recent = (at >= months_before(as_of, 12)) & (at < F.lit(as_of))
    prior = (at >= months_before(as_of, 24)) & (at < months_before(as_of, 12))
    seconds = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.max(F.when(at < F.lit(as_of), at)))
    return known_at(transactions(spark, data_dir, columns), as_of, "ingested_at", "transaction_id").groupBy("customer_id").agg(
        sum_or_zero(F.when(recent, net_revenue())).alias("revenue_12m_usd"),
        sum_or_zero(F.when(prior, net_revenue())).alias("revenue_prior_12m_usd"),
        F.floor(seconds / F.lit(86_400_000_000)).cast("int").alias("days_since_purchase"))


def churn_behaviour_table(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """One row per labelled customer: engagement features, events, support tickets, usage and revenue as known at ``as_of``.

    Each fact table becomes one row per customer before it is joined. Written as a table for training.
    """
    master = with_engagement(current(spark, data_dir, ["daily_active_users", "feature_adoption_pct", "churn"])).where("churn IS NOT NULL")
    rows = master.select("customer_id", F.col("churn").cast("int"), *ENGAGEMENT_NUMERIC, *ENGAGEMENT_TEXT)
    for figures in (event_counts, usage_figures, purchase_figures):
        rows = rows.join(figures(spark, data_dir, as_of), "customer_id", "left")
    rows = rows.na.fill(0, ["events_90d", "tickets_12m", "revenue_12m_usd", "revenue_prior_12m_usd"])
    path = output_path(spark, "churn", dataset_tag(data_dir), f"behaviour-{as_of:%Y%m%dT%H%M%S}", out_dir=out_dir)
    return spark.read.parquet(write_table(rows, path))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHURN_BEHAVIOUR_TABLE_SQL = """
WITH cur AS (
  SELECT c.customer_id, max(c.daily_active_users) AS dau, max(c.feature_adoption_pct) AS adoption, max(c.churn) AS churn
  FROM fact_customers c
  JOIN (SELECT customer_id, max(updated_at) AS mu FROM fact_customers WHERE customer_id IS NOT NULL GROUP BY 1) m
    ON c.customer_id = m.customer_id AND c.updated_at = m.mu GROUP BY 1),
ev AS (
  SELECT customer_id, count(DISTINCT event_id) AS events_90d FROM fact_engagement_events
  WHERE ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND event_ts >= TIMESTAMPTZ '2024-10-03 00:00:00+00' GROUP BY 1),
us AS (
  SELECT customer_id, sum(support_tickets) AS tickets_12m, avg(daily_active_users) AS dau_12m FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, usage_month ORDER BY reported_at DESC) AS rn
    FROM fact_usage_monthly WHERE reported_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') t
  WHERE rn = 1 AND usage_month >= DATE '2024-01-01' AND usage_month < DATE '2025-01-01' GROUP BY 1),
tx AS (
  SELECT customer_id, transaction_date AS day, transaction_amount_local * fx_rate_to_usd * (1 - discount_pct / 100) AS net FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM fact_transactions WHERE ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') t WHERE rn = 1),
rv AS (
  SELECT customer_id,
         sum(net) FILTER (WHERE day >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND day < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS r0,
         sum(net) FILTER (WHERE day >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND day < TIMESTAMPTZ '2024-01-01 00:00:00+00') AS r1,
         max(day) FILTER (WHERE day < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS latest
  FROM tx GROUP BY 1)
SELECT cur.customer_id, churn, CASE WHEN mx <> 0 THEN dau / mx END AS activity_ratio, 0.6 * adoption + 0.4 * dau AS engagement_score,
       CASE WHEN adoption < 30 THEN 1 WHEN adoption >= 30 THEN 0 END AS low_adoption, adoption * dau AS adoption_x_dau,
       CASE WHEN adoption <= 0 OR adoption > 100 THEN NULL WHEN adoption <= 25 THEN 'Low' WHEN adoption <= 50 THEN 'Medium'
            WHEN adoption <= 75 THEN 'High' WHEN adoption <= 100 THEN 'Very High' END AS adoption_level,
       coalesce(events_90d, 0) AS events_90d, coalesce(tickets_12m, 0) AS tickets_12m, dau_12m,
       coalesce(r0, 0) AS revenue_12m_usd, coalesce(r1, 0) AS revenue_prior_12m_usd,
       CAST(floor(epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00' - latest) / 86400) AS INTEGER) AS days_since_purchase
FROM cur LEFT JOIN ev USING (customer_id) LEFT JOIN us USING (customer_id) LEFT JOIN rv USING (customer_id),
     (SELECT max(dau) AS mx FROM cur) m
WHERE churn IS NOT NULL"""
