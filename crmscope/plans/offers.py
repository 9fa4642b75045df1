"""What each customer buys and might buy next: product offers and a profile of its invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import norm_key, utc_date
from crmscope.operators.dedup import latest_per_key
from crmscope.sources.tables import dimension, transactions


def cross_sell_recommendations(spark: SparkSession, data_dir: str, offers: int = 3) -> DataFrame:
    """Up to ``offers`` products for each customer, by the share of buyers of one of its products who also bought them.

    Lines shrink to one row per customer and product before anything is compared, so a customer with
    very many lines weighs no more than its number of products.
    """
    lines = latest_per_key(transactions(spark, data_dir, ["transaction_id", "customer_id", "product_id", "transaction_amount_local", "ingested_at"]),
                           "transaction_id", "ingested_at")
    # Dealt by customer once; all that follows per customer stays where it is, as the confidences of product pairs are broadcast.
    owned = lines.where("customer_id IS NOT NULL AND product_id IS NOT NULL AND transaction_amount_local > 0") \
        .select("customer_id", "product_id").distinct().repartition("customer_id")
    other = owned.select("customer_id", F.col("product_id").alias("also"))
    both = owned.join(other, "customer_id").groupBy("product_id", "also").agg(F.count(F.lit(1)).alias("both"))
    buyers = both.where("product_id = also").select("product_id", F.col("both").alias("buyers"))
    confidence = both.join(buyers, "product_id").select("product_id", "also", (F.col("both") / F.col("buyers")).alias("score"))
    # Pairs take places by score, the smaller product last on a tie, so that the best of a customer's pairs is a plain maximum.
    place = F.row_number().over(Window.partitionBy("also").orderBy("score", F.desc("product_id")))
    placed = confidence.withColumn("place", place)
    # A product that the customer has is among its own pairs.
    found = owned.join(F.broadcast(placed.drop("score")), "product_id").groupBy("customer_id", "also") \
        .agg(F.max("place").alias("place"), F.bool_or(F.col("product_id") == F.col("also")).alias("bought")).where("NOT bought") \
        .join(F.broadcast(placed.withColumnRenamed("product_id", "because_product_id")), ["also", "place"])
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "also"))
    names = dimension(spark, data_dir, "dim_product", ["product_id", "product_name"])
    return found.withColumn("rank", rank).where(F.col("rank") <= offers).withColumnRenamed("also", "product_id").join(names, "product_id", "left").select(
        "customer_id", "rank", "product_id", "product_name", "because_product_id", "score")


def customer_billing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's invoice lines, median days between invoice dates, add-on purchases, and shares of discounted and unpaid lines."""
    columns = ["transaction_id", "customer_id", "product_id", "transaction_date", "transaction_amount_local", "discount_pct", "payment_status", "ingested_at"]
    lines = latest_per_key(transactions(spark, data_dir, columns), "transaction_id", "ingested_at").where("customer_id IS NOT NULL")
    products = dimension(spark, data_dir, "dim_product", ["product_id", "product_name"])
    add_on = (F.col("transaction_amount_local") > 0) & F.contains(F.lower("product_name"), F.lit("add-on"))
    figures = lines.join(products, "product_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(add_on).alias("add_on_purchases"),
        F.try_divide(F.count_if(F.col("discount_pct") > 0), F.count("discount_pct")).alias("discount_share"),
        (F.count_if(norm_key("payment_status").isin("pending", "failed")) / F.count(F.lit(1))).alias("unpaid_share"))
    # One row per customer and day: no more than the calendar has, whatever the number of lines.
    days = lines.select("customer_id", utc_date("transaction_date", spark).alias("day")).where("day IS NOT NULL").distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    gaps = days.withColumn("gap", gap).groupBy("customer_id").agg(F.percentile("gap", F.lit(0.5)).alias("invoice_gap_days"))
    return figures.join(gaps, "customer_id", "left").select(
        "customer_id", "lines", "invoice_gap_days", "add_on_purchases", "discount_share", "unpaid_share")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST = """WITH l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn FROM fact_transactions) t WHERE rn = 1),"""

CROSS_SELL_RECOMMENDATIONS_SQL = _LATEST + """
o AS (SELECT DISTINCT customer_id AS c, product_id AS p FROM l WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND transaction_amount_local > 0),
conf AS (SELECT a.p AS q, b.p, count(*) / (SELECT count(*) FROM o WHERE o.p = a.p) AS s FROM o a JOIN o b USING (c) GROUP BY 1, 2),
best AS (SELECT o.c, conf.p, conf.s, conf.q, row_number() OVER (PARTITION BY o.c, conf.p ORDER BY conf.s DESC, conf.q) AS first
         FROM o JOIN conf ON conf.q = o.p WHERE (o.c, conf.p) NOT IN (SELECT (c, p) FROM o)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY c ORDER BY s DESC, p) AS rank FROM best WHERE first = 1)
SELECT c AS customer_id, CAST(rank AS INT) AS rank, p AS product_id, product_name, q AS because_product_id, s AS score
FROM ranked LEFT JOIN dim_product ON product_id = p WHERE rank <= 3"""

CUSTOMER_BILLING_PROFILE_SQL = _LATEST + """
d AS (SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS day FROM l WHERE transaction_date IS NOT NULL),
g AS (SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d),
m AS (SELECT customer_id, quantile_cont(gap, 0.5) AS invoice_gap_days FROM g GROUP BY 1)
SELECT customer_id, count(*) AS lines, any_value(invoice_gap_days) AS invoice_gap_days,
       count(*) FILTER (transaction_amount_local > 0 AND product_name ILIKE '%add-on%') AS add_on_purchases,
       CASE WHEN count(discount_pct) > 0 THEN count(*) FILTER (discount_pct > 0) / count(discount_pct) END AS discount_share,
       count(*) FILTER (lower(trim(payment_status)) IN ('pending', 'failed')) / count(*) AS unpaid_share
FROM l LEFT JOIN dim_product USING (product_id) LEFT JOIN m USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY customer_id"""
