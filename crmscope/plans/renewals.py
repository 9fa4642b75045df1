"""Contracts due for renewal, by month, from the renewal dates in CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.functions.columns import sum_or_zero
from crmscope.plans.customers import current
from crmscope.plans.exports import assemble_rows
from crmscope.sources.export_lines import read_extract_lines


def renewal_calendar(spark: SparkSession, folder: str, data_dir: str, glob: str = "*.csv") -> DataFrame:
    """Per month, the customers due for renewal, their contract value and the part of it at risk.

    ``folder`` holds CSV extracts, each with its own header; unreadable files are skipped. A customer
    counts once, with its latest renewal date. Value and renewal probability come from its current
    record; a customer without one adds no value.
    """
    rows = assemble_rows(read_extract_lines(spark, folder, glob), columns=[("customer_id", "id"), ("renewal_date", "date")])
    due = rows.where("customer_id IS NOT NULL AND renewal_date IS NOT NULL").groupBy("customer_id").agg(F.max("renewal_date").alias("renewal_date"))
    values = current(spark, data_dir, ["acv_usd", "renewal_probability"]).drop("updated_at")
    return due.join(values, "customer_id", "left").groupBy(F.trunc("renewal_date", "month").alias("renewal_month")).agg(
        F.count(F.lit(1)).alias("customers"), sum_or_zero("acv_usd").alias("acv_usd"),
        sum_or_zero(F.col("acv_usd") * (1 - F.col("renewal_probability"))).alias("at_risk_usd")).orderBy("renewal_month")
