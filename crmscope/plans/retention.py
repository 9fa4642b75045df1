"""Who leaves: churn by engagement, and the share of customers retained after each month of tenure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import tidy_title
from crmscope.plans.churn import labelled_current
from crmscope.plans.engagement import DEFAULT_AS_OF
from crmscope.sources.tables import engagement_events


def engagement_churn_lift(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Churn rate by decile of a customer's events in the 90 days before ``as_of``.

    Deciles come from the number of customers per event count: a table with far fewer rows than there
    are events, since many customers share each low count.
    """
    day = F.lit(as_of).cast("timestamp")
    recent = engagement_events(spark, data_dir, ["event_id", "customer_id", "event_ts"]).where(
        (F.col("event_ts") < day) & (F.col("event_ts") >= day - F.expr("INTERVAL 90 DAYS")))
    events = recent.select("event_id", "customer_id").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"))
    counts = labelled_current(spark, data_dir, []).join(events, "customer_id", "left").groupBy(
        F.coalesce("events", F.lit(0)).alias("events")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("churn") == 1).alias("churned"))
    fewer = F.coalesce(F.sum("n").over(Window.orderBy("events").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everyone = Window.partitionBy()
    placed = counts.select("*", F.sum("n").over(everyone).alias("all"), F.sum("churned").over(everyone).alias("all_churned"), fewer.alias("fewer"))
    rate = F.col("churned") / F.col("customers")
    return placed.groupBy((1 + F.floor(10 * F.col("fewer") / F.col("all"))).cast("int").alias("decile"), "all", "all_churned").agg(
        F.sum("n").alias("customers"), F.min("events").alias("min_events"), F.max("events").alias("max_events"), F.sum("churned").alias("churned")).select(
        "decile", "customers", "min_events", "max_events", "churned", rate.alias("churn_rate"),
        F.when(F.col("all_churned") > 0, rate / (F.col("all_churned") / F.col("all"))).alias("lift")).orderBy("decile")


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract type, the share of customers retained after each month of tenure.

    A customer who hasn't left counts as at risk up to the present tenure and not beyond. Customers are
    counted per month of tenure first, so the windows hold one row per month.
    """
    months = labelled_current(spark, data_dir, ["tenure_months", "contract_type"]).where("tenure_months IS NOT NULL").groupBy(
        F.coalesce(tidy_title("contract_type"), F.lit("Unknown")).alias("contract_type"), F.floor("tenure_months").cast("int").alias("tenure_months")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == 1).alias("churned"))
    longer = Window.partitionBy("contract_type").orderBy(F.desc("tenure_months"))
    upto = Window.partitionBy("contract_type").orderBy("tenure_months")
    at_risk = months.withColumn("at_risk", F.sum("customers").over(longer))
    return at_risk.select("contract_type", "tenure_months", "at_risk", "churned",
                          F.product(1 - F.col("churned") / F.col("at_risk")).over(upto).alias("retained_share"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURRENT = """WITH cur AS (
  SELECT c.customer_id, max(c.churn) AS churn, max(c.tenure_months) AS tenure, max(c.contract_type) AS contract_type FROM fact_customers c
  JOIN (SELECT customer_id, max(updated_at) AS mu FROM fact_customers WHERE customer_id IS NOT NULL GROUP BY 1) m
    ON c.customer_id = m.customer_id AND c.updated_at = m.mu GROUP BY 1 HAVING max(c.churn) IS NOT NULL),"""

ENGAGEMENT_CHURN_LIFT_SQL = _CURRENT + """
e AS (SELECT customer_id, count(DISTINCT event_id) AS n FROM fact_engagement_events
      WHERE event_ts >= TIMESTAMPTZ '2024-10-03 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1),
c AS (SELECT cur.churn, coalesce(n, 0) AS n FROM cur LEFT JOIN e USING (customer_id)),
d AS (SELECT *, 1 + 10 * (rank() OVER (ORDER BY n) - 1) // (SELECT count(*) FROM c) AS decile FROM c)
SELECT CAST(decile AS INT) AS decile, count(*) AS customers, min(n) AS min_events, max(n) AS max_events, count(*) FILTER (churn = 1) AS churned,
       avg(CASE WHEN churn = 1 THEN 1.0 ELSE 0.0 END) AS churn_rate,
       avg(CASE WHEN churn = 1 THEN 1.0 ELSE 0.0 END) / (SELECT nullif(avg(CASE WHEN churn = 1 THEN 1.0 ELSE 0.0 END), 0) FROM c) AS lift
FROM d GROUP BY 1"""

CHURN_SURVIVAL_CURVE_SQL = _CURRENT + """
c AS (SELECT lower(trim(coalesce(contract_type, 'unknown'))) AS k, CAST(floor(tenure) AS INT) AS t, churn FROM cur WHERE tenure IS NOT NULL),
m AS (SELECT k, t, count(*) FILTER (churn = 1) AS churned FROM c GROUP BY 1, 2),
r AS (SELECT m.*, (SELECT count(*) FROM c WHERE c.k = m.k AND c.t >= m.t) AS at_risk FROM m)
SELECT CASE k WHEN 'month-to-month' THEN 'Month-To-Month' WHEN 'multi-year' THEN 'Multi-Year' ELSE upper(k[1]) || k[2:] END AS contract_type,
       t AS tenure_months, at_risk, churned, (SELECT product(1 - b.churned / b.at_risk) FROM r b WHERE b.k = r.k AND b.t <= r.t) AS retained_share
FROM r"""
