"""One wide row per customer: current master record, region and sector, revenue,
engagement and latest usage.

Every input is first reduced to one row per customer by its own aggregate (each
hash-partitioned on customer_id with a map-side partial step), then the per-customer
tables are joined on that key; the small dimension tables are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.operators.dedup import latest_per_key
from crmscope.plans import revenue as rv
from crmscope.plans.customers import current
from crmscope.plans.engagement import unique_events
from crmscope.sources.tables import dimension, usage_monthly

COLUMNS = ["customer_id", "account_name", "region", "sector", "revenue_usd", "clean_lines", "events",
           "last_event_ts", "latest_usage_month", "latest_dau"]


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, ["account_name", "geo_id", "industry_id"])
    geo = dimension(spark, data_dir, "dim_geography", ["geo_id", "region"])
    ind = dimension(spark, data_dir, "dim_industry", ["industry_id", "sector"])
    rev = rv._clean(spark, data_dir).groupBy("customer_id").agg(
        F.coalesce(F.sum("net_revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
        F.count(F.lit(1)).alias("clean_lines"))
    ev = unique_events(spark, data_dir, ["customer_id", "event_ts"]).where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"), F.max("event_ts").alias("last_event_ts"))
    snaps = latest_per_key(usage_monthly(spark, data_dir, ["customer_id", "usage_month", "daily_active_users",
                                                          "reported_at"]),
                           ["customer_id", "usage_month"], "reported_at")
    use = snaps.groupBy("customer_id").agg(
        F.max(F.struct("usage_month", "daily_active_users")).alias("u"))
    out = (cur.join(F.broadcast(geo), "geo_id", "left").join(F.broadcast(ind), "industry_id", "left")
           .join(rev, "customer_id", "left").join(ev, "customer_id", "left").join(use, "customer_id", "left"))
    return out.select("customer_id", "account_name", "region", "sector", "revenue_usd",
                      F.coalesce(F.col("clean_lines"), F.lit(0)).cast("bigint").alias("clean_lines"),
                      F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"), "last_event_ts",
                      F.col("u.usage_month").alias("latest_usage_month"),
                      F.col("u.daily_active_users").alias("latest_dau"))


CUSTOMER_360_SQL = "WITH lines AS (" + rv.CLEAN_LINES_SQL + """),
cur AS (
  SELECT c.customer_id, max(c.account_name) AS account_name, max(c.geo_id) AS geo_id,
         max(c.industry_id) AS industry_id
  FROM fact_customers c
  JOIN (SELECT customer_id, max(updated_at) AS mu FROM fact_customers WHERE customer_id IS NOT NULL
        GROUP BY customer_id) m ON c.customer_id = m.customer_id AND c.updated_at = m.mu
  GROUP BY c.customer_id),
rev AS (SELECT customer_id, coalesce(sum(net_revenue_usd), 0) AS revenue_usd, count(*) AS clean_lines
        FROM lines GROUP BY customer_id),
ev AS (SELECT customer_id, count(DISTINCT event_id) AS events, max(event_ts) AS last_event_ts
       FROM fact_engagement_events WHERE customer_id IS NOT NULL GROUP BY customer_id),
snap AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, usage_month
                                                     ORDER BY reported_at DESC) AS rn
                        FROM fact_usage_monthly) t WHERE rn = 1),
lu AS (SELECT customer_id, max(usage_month) AS latest_usage_month FROM snap GROUP BY customer_id)
SELECT cur.customer_id, cur.account_name, g.region, i.sector, rev.revenue_usd,
       coalesce(rev.clean_lines, 0) AS clean_lines, coalesce(ev.events, 0) AS events, ev.last_event_ts,
       lu.latest_usage_month, s.daily_active_users AS latest_dau
FROM cur
LEFT JOIN dim_geography g ON g.geo_id = cur.geo_id
LEFT JOIN dim_industry i ON i.industry_id = cur.industry_id
LEFT JOIN rev ON rev.customer_id = cur.customer_id
LEFT JOIN ev ON ev.customer_id = cur.customer_id
LEFT JOIN lu ON lu.customer_id = cur.customer_id
LEFT JOIN snap s ON s.customer_id = cur.customer_id AND s.usage_month = lu.latest_usage_month"""
