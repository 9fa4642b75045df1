"""Revenue cohorts: how many of the customers who first paid in a quarter still pay in
each later quarter.

All steps are aggregates over clean lines reduced to distinct (customer, quarter)
pairs, so the hot customer contributes one row per quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.functions.columns import label_quarter, label_year
from crmscope.plans import revenue as rv


def cohort_retention(lines: DataFrame) -> DataFrame:
    active = (lines.select("customer_id", label_year().alias("y"), label_quarter().alias("q"))
              .where(F.col("y").isNotNull() & F.col("q").between(1, 4))
              .select("customer_id", (F.col("y") * 4 + F.col("q") - 1).alias("qi")).distinct())
    first = active.groupBy("customer_id").agg(F.min("qi").alias("cohort_qi"))
    sizes = first.groupBy("cohort_qi").agg(F.count(F.lit(1)).alias("cohort_customers"))
    per = (active.join(first, "customer_id")
           .groupBy("cohort_qi", (F.col("qi") - F.col("cohort_qi")).alias("quarter_offset"))
           .agg(F.count(F.lit(1)).alias("active_customers")))
    out = per.join(sizes, "cohort_qi")
    return out.select(F.floor(F.col("cohort_qi") / 4).cast("int").alias("cohort_year"),
                      (F.col("cohort_qi") % 4 + 1).cast("int").alias("cohort_quarter"),
                      F.col("quarter_offset").cast("int"), "cohort_customers", "active_customers",
                      (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


def revenue_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-paying quarter (cohort) and quarters since: cohort size, customers with
    clean revenue lines in that quarter, and their share of the cohort."""
    return cohort_retention(rv._clean(spark, data_dir))


REVENUE_COHORT_RETENTION_SQL = "WITH lines AS (" + rv.CLEAN_LINES_SQL + """),
active AS (
  SELECT DISTINCT customer_id,
         CAST(right(fiscal_quarter, 4) AS INTEGER) * 4 + CAST(substr(fiscal_quarter, 2, 1) AS INTEGER) - 1 AS qi
  FROM lines
  WHERE regexp_full_match(right(fiscal_quarter, 4), '[0-9]{4}')
    AND regexp_full_match(substr(fiscal_quarter, 2, 1), '[1-4]')),
first AS (SELECT customer_id, min(qi) AS cohort_qi FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_qi, count(*) AS cohort_customers FROM first GROUP BY cohort_qi)
SELECT CAST(f.cohort_qi // 4 AS INTEGER) AS cohort_year, CAST(f.cohort_qi % 4 + 1 AS INTEGER) AS cohort_quarter,
       CAST(a.qi - f.cohort_qi AS INTEGER) AS quarter_offset, s.cohort_customers,
       count(*) AS active_customers, count(*) / s.cohort_customers AS retention
FROM active a JOIN first f USING (customer_id) JOIN sizes s ON s.cohort_qi = f.cohort_qi
GROUP BY f.cohort_qi, a.qi - f.cohort_qi, s.cohort_customers"""
