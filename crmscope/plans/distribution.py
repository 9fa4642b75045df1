"""Distribution reports of revenue: approximate distinct payers and quantiles per
quarter, an equal-width histogram of line revenue, a kernel density of customer
totals, and box-plot statistics of customer revenue per quarter.

The approximate reports trade exactness for a fixed-size sketch per group
(HyperLogLog++ for distinct counts, a quantile summary for percentiles), so their cost
and memory stay flat as a quarter grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.operators import profiling as prof
from crmscope.plans import revenue as rv
from crmscope.sources.tables import transactions


def approx_distinct_customers_per_quarter(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per label (1% standard error by
    default, well inside a 5% bound) with the exact row count."""
    tx = transactions(spark, data_dir, ["customer_id", "fiscal_quarter"]) \
        .where(F.col("customer_id").isNotNull() & F.col("fiscal_quarter").isNotNull())
    return tx.groupBy("fiscal_quarter").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("rows"))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line net revenue per label; rank error
    at most n / ``accuracy``."""
    lines = rv._clean(spark, data_dir).where(F.col("net_revenue_usd").isNotNull())
    q = lines.groupBy("fiscal_quarter").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("net_revenue_usd", [0.5, 0.9], accuracy).alias("q"))
    return q.select("fiscal_quarter", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def revenue_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return prof.histogram(rv._clean(spark, data_dir), "net_revenue_usd", bins)


def revenue_kernel_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    totals = rv.customer_total_from_lines(rv._clean(spark, data_dir))
    return prof.kernel_density(totals, "revenue_usd", points)


def quarterly_revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cq = rv.customer_quarter_from_lines(rv._clean(spark, data_dir))
    return prof.box_stats(cq, "fiscal_quarter", "revenue_usd")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LINES = "WITH lines AS (" + rv.CLEAN_LINES_SQL + ")"

REVENUE_HISTOGRAM_SQL = _LINES + """,
v AS (SELECT net_revenue_usd AS v FROM lines WHERE net_revenue_usd IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / 20)) + 1, 20) AS INTEGER) AS bin FROM v, r),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 20) AS lower,
       CASE WHEN g.bin = 20 THEN hi ELSE lo + g.bin * ((hi - lo) / 20) END AS upper,
       count(b.bin) AS count
FROM g CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, lo, hi ORDER BY g.bin"""

REVENUE_KERNEL_DENSITY_SQL = _LINES + """,
tot AS (SELECT customer_id, coalesce(sum(net_revenue_usd), 0) AS v FROM lines GROUP BY customer_id),
st AS (SELECT count(*) AS n, stddev_samp(v) * power(count(*), -0.2) AS h, min(v) AS mn, max(v) AS mx FROM tot),
g AS (SELECT CAST(i AS INTEGER) AS point, mn - 3 * h + (i - 1) * ((mx - mn + 6 * h) / 199) AS x, n, h
      FROM st, range(1, 201) t(i) WHERE n >= 2 AND h > 0)
SELECT point, x, sum(exp(-0.5 * power((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, tot GROUP BY point, x, n, h ORDER BY point"""

QUARTERLY_REVENUE_BOX_STATS_SQL = _LINES + """,
cq AS (SELECT customer_id, fiscal_quarter, coalesce(sum(net_revenue_usd), 0) AS v FROM lines
       GROUP BY customer_id, fiscal_quarter),
q AS (SELECT fiscal_quarter, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM cq GROUP BY fiscal_quarter)
SELECT q.fiscal_quarter, n, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN cq USING (fiscal_quarter)
GROUP BY q.fiscal_quarter, n, q1, median, q3"""
