"""Per-transaction history jobs: sequence features per customer, gap-free surrogate ids,
and the per-customer quarterly revenue series with lags.

Per-customer sequences use the balanced ordered scan (``operators.ordering``) rather
than ``Window.partitionBy(customer_id)``: one customer may own a large share of all
lines, and a per-customer window would give all of them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import label_quarter, label_year, utc_date
from crmscope.operators.dedup import latest_per_key
from crmscope.operators.ordering import ordered_scan, sequence_numbers
from crmscope.plans import revenue as rv
from crmscope.session import output_path
from crmscope.sources import sinks
from crmscope.sources.tables import customers, transactions

FEATURE_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "year", "quarter", "month",
                   "revenue_usd", "prev_revenue_usd", "revenue_growth_usd", "avg_last3_revenue_usd",
                   "lifetime_value_usd", "tenure_months"]


def whole_days_between(later, earlier):
    """Whole days from ``earlier`` to ``later``, rounded down (negative spans too)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def tenure_months(later, earlier):
    """Whole days divided by 30, truncated toward zero; null if either date is missing."""
    days = whole_days_between(later, earlier)
    return (days / F.lit(30)).cast("int")


def transaction_feature_frame(tx: DataFrame, cust: DataFrame) -> DataFrame:
    latest = latest_per_key(tx, "transaction_id", "ingested_at").where(F.col("customer_id").isNotNull())
    base = latest.select("transaction_id", "customer_id", "transaction_date",
                         (F.col("transaction_amount_local") * F.col("fx_rate_to_usd") *
                          (F.lit(1.0) - F.col("discount_pct") / F.lit(100.0))).alias("revenue_usd"))
    scan = ordered_scan(base, "customer_id",
                        [F.col("transaction_date").asc_nulls_last(), F.col("transaction_id").asc()],
                        "revenue_usd")
    # Mean of the non-null values among this row and the two before it.
    last3 = [F.col("revenue_usd"), F.col("_prev1"), F.col("_prev2")]
    s3 = sum(F.coalesce(x, F.lit(0.0)) for x in last3)
    n3 = sum(F.when(x.isNotNull(), 1).otherwise(0) for x in last3)
    since = cust.where(F.col("customer_id").isNotNull()).groupBy("customer_id") \
        .agg(F.min("customer_since").alias("customer_since"))
    utc_day = utc_date("transaction_date", tx.sparkSession)
    out = scan.join(since, "customer_id", "left").select(
        "transaction_id", "customer_id", "transaction_date",
        F.year(utc_day).alias("year"), F.quarter(utc_day).alias("quarter"),
        F.month(utc_day).alias("month"), "revenue_usd",
        F.col("_prev1").alias("prev_revenue_usd"),
        (F.col("revenue_usd") - F.col("_prev1")).alias("revenue_growth_usd"),
        F.when(n3 > 0, s3 / n3).alias("avg_last3_revenue_usd"),
        F.when(F.col("revenue_usd").isNotNull(), F.col("_run_sum")).alias("lifetime_value_usd"),
        tenure_months(F.col("transaction_date"), F.col("customer_since")).alias("tenure_months"))
    return out


def transaction_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-transaction history features, written as a table and read back."""
    tx = transactions(spark, data_dir, ["transaction_id", "customer_id", "transaction_date",
                                        "transaction_amount_local", "fx_rate_to_usd", "discount_pct",
                                        "ingested_at"])
    cust = customers(spark, data_dir, ["customer_id", "customer_since"])
    path = output_path(spark, "transaction_features", out_dir=out_dir)
    sinks.write_table(transaction_feature_frame(tx, cust), path)
    return spark.read.parquet(path)


def transaction_sequential_ids(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Gap-free ids in (transaction_date nulls last, transaction_id) order, from start + 1."""
    tx = transactions(spark, data_dir, ["transaction_id", "transaction_date", "ingested_at"])
    latest = latest_per_key(tx, "transaction_id", "ingested_at").select("transaction_id", "transaction_date")
    return sequence_numbers(latest, [F.col("transaction_date").asc_nulls_last(),
                                     F.col("transaction_id").asc()], start=start)


def quarter_index(year, quarter):
    return year * 4 + (quarter - 1)


def customer_quarter_lag_frame(cq: DataFrame) -> DataFrame:
    """Gap-free quarterly series per customer with lags and the previous-four mean.

    Input rows are already one per customer and label, so each customer has at most one
    row per calendar quarter of the data's span and the per-customer window is small.
    """
    parsed = cq.select("customer_id", label_year().alias("year"), label_quarter().alias("quarter"),
                       "revenue_usd").where(F.col("year").isNotNull() & F.col("quarter").between(1, 4))
    per_q = parsed.groupBy("customer_id", "year", "quarter").agg(F.sum("revenue_usd").alias("revenue_usd")) \
        .withColumn("qi", quarter_index(F.col("year"), F.col("quarter")))
    span = per_q.groupBy("customer_id").agg(F.min("qi").alias("lo"), F.max("qi").alias("hi"))
    grid = span.select("customer_id", F.explode(F.sequence("lo", "hi")).alias("qi"))
    full = grid.join(per_q.select("customer_id", "qi", "revenue_usd"), ["customer_id", "qi"], "left") \
        .select("customer_id", "qi", F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"))
    w = Window.partitionBy("customer_id").orderBy("qi")
    return full.select(
        "customer_id", F.floor(F.col("qi") / 4).cast("int").alias("year"),
        (F.col("qi") % 4 + 1).cast("int").alias("quarter"), "revenue_usd",
        F.lag("revenue_usd", 1).over(w).alias("lag1_usd"), F.lag("revenue_usd", 2).over(w).alias("lag2_usd"),
        F.avg("revenue_usd").over(w.rowsBetween(-4, -1)).alias("prev4_mean_usd"))


def customer_quarter_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cq = rv.customer_quarter_from_lines(rv._clean(spark, data_dir))
    return customer_quarter_lag_frame(cq)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM fact_transactions) t WHERE rn = 1
)"""

TRANSACTION_SEQUENTIAL_IDS_SQL = _LATEST + """
SELECT transaction_id, transaction_date,
       row_number() OVER (ORDER BY transaction_date ASC NULLS LAST, transaction_id) AS seq_id
FROM latest"""

TRANSACTION_FEATURES_SQL = _LATEST + """,
base AS (
  SELECT transaction_id, customer_id, transaction_date,
         transaction_amount_local * fx_rate_to_usd * (1 - discount_pct / 100) AS revenue_usd
  FROM latest WHERE customer_id IS NOT NULL
),
since AS (SELECT customer_id, min(customer_since) AS customer_since FROM fact_customers
          WHERE customer_id IS NOT NULL GROUP BY customer_id),
w AS (
  SELECT b.*,
         lag(revenue_usd, 1) OVER o AS prev_revenue_usd,
         avg(revenue_usd) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_last3_revenue_usd,
         sum(revenue_usd) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_sum
  FROM base b
  WINDOW o AS (PARTITION BY customer_id ORDER BY transaction_date ASC NULLS LAST, transaction_id)
)
SELECT w.transaction_id, w.customer_id, w.transaction_date,
       CAST(year(w.transaction_date) AS INTEGER) AS year,
       CAST(quarter(w.transaction_date) AS INTEGER) AS quarter,
       CAST(month(w.transaction_date) AS INTEGER) AS month,
       w.revenue_usd, w.prev_revenue_usd, w.revenue_usd - w.prev_revenue_usd AS revenue_growth_usd,
       w.avg_last3_revenue_usd,
       CASE WHEN w.revenue_usd IS NOT NULL THEN w.run_sum END AS lifetime_value_usd,
       CAST(trunc(floor((epoch_us(w.transaction_date) - epoch_us(s.customer_since)) / 86400000000.0) / 30)
            AS INTEGER) AS tenure_months
FROM w LEFT JOIN since s ON s.customer_id = w.customer_id"""

CUSTOMER_QUARTER_LAG_FEATURES_SQL = "WITH cq AS (" + rv.CUSTOMER_QUARTER_REVENUE_SQL + """),
p AS (
  SELECT customer_id, CAST(right(fiscal_quarter, 4) AS INTEGER) AS year,
         CAST(substr(fiscal_quarter, 2, 1) AS INTEGER) AS quarter, revenue_usd
  FROM cq
  WHERE regexp_full_match(right(fiscal_quarter, 4), '[0-9]{4}')
    AND regexp_full_match(substr(fiscal_quarter, 2, 1), '[1-4]')
),
q AS (SELECT customer_id, year * 4 + quarter - 1 AS qi, sum(revenue_usd) AS revenue_usd
      FROM p GROUP BY 1, 2),
span AS (SELECT customer_id, min(qi) AS lo, max(qi) AS hi FROM q GROUP BY 1),
grid AS (SELECT customer_id, unnest(range(lo, hi + 1)) AS qi FROM span),
full_ AS (SELECT g.customer_id, g.qi, coalesce(q.revenue_usd, 0) AS revenue_usd
          FROM grid g LEFT JOIN q USING (customer_id, qi))
SELECT customer_id, CAST(qi // 4 AS INTEGER) AS year, CAST(qi % 4 + 1 AS INTEGER) AS quarter, revenue_usd,
       lag(revenue_usd, 1) OVER o AS lag1_usd, lag(revenue_usd, 2) OVER o AS lag2_usd,
       avg(revenue_usd) OVER (o ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prev4_mean_usd
FROM full_
WINDOW o AS (PARTITION BY customer_id ORDER BY qi)"""
