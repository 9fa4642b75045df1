"""Incremental refresh of customer-quarter revenue from daily transaction loads.

A load is the set of transaction rows ingested on one calendar day (UTC), applied in
day order. Two tables are kept, both split by quarter label:

- ``line_versions``: the latest version of every transaction_id seen so far (clean or not);
- ``revenue_versions``: the customer-quarter totals over its clean lines.

A merge touches the quarters of its new lines and of the stored lines that they replace.
It writes these quarters, and only these, to a new folder; then one record in ``merges``
publishes them. A quarter's rows are those of the last published merge that covers it, so
nothing is ever rewritten in place: a merge stopped midway stays unseen and is simply done
again, and readers never meet a half-written table. Totals are recomputed from whole
quarters rather than adjusted, so applying a load twice changes nothing.

Stored lines that a load replaces are found by their ids, the only column read outside the
touched quarters. Consecutive days can be merged together (latest-wins replacement is the
same whether the days are applied one by one or as one run), which ``days_per_merge`` sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.functions.columns import net_revenue, sum_or_zero, utc_wall_clock
from crmscope.operators.dedup import latest_per_key
from crmscope.operators.merge import columns_of, current_rows, new_merge, part_name, publish, published_merges
from crmscope.plans import revenue as rv
from crmscope.session import dataset_tag, ensure_checkpoint_dir, output_path
from crmscope.sources.tables import transactions

LINE_COLUMNS = [*rv.LINE_COLUMNS, "ingested_at"]
REVENUE_SCHEMA = "customer_id bigint, fiscal_quarter string, revenue_usd double, lines bigint"


def current_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The customer-quarter table after the last published merge."""
    return current_rows(spark, f"{root}/revenue_versions", REVENUE_SCHEMA, published_merges(spark, root)).drop("part")


def apply_loads(spark: SparkSession, batch: DataFrame, root: str, last_day: str) -> None:
    """Merge one run of loads (already restricted to its days) into the two tables."""
    ensure_checkpoint_dir(spark)
    merges = published_merges(spark, root)
    number, merge = new_merge(merges)
    new = latest_per_key(batch.select(*LINE_COLUMNS), "transaction_id", "ingested_at") \
        .withColumn("part", part_name(F.col("fiscal_quarter"))).checkpoint(eager=True)
    schema = columns_of(new)
    stored = current_rows(spark, f"{root}/line_versions", schema, merges)
    replaced = stored.select("transaction_id", "part").join(new.select("transaction_id"), "transaction_id", "left_semi")
    touched = {r.part for r in new.select("part").union(replaced.select("part")).distinct().collect()}

    lines_path = f"{root}/line_versions/merge={merge}"
    latest_per_key(stored.where(F.col("part").isin(list(touched))).unionByName(new), "transaction_id", "ingested_at") \
        .write.partitionBy("part").parquet(lines_path)
    lines = spark.read.schema(f"{schema}, part string").parquet(lines_path)
    clean = lines.where(rv.is_clean()).select("customer_id", "fiscal_quarter", "part", net_revenue().alias("net"))
    clean.groupBy("customer_id", "fiscal_quarter", "part").agg(
        sum_or_zero("net").alias("revenue_usd"), F.count(F.lit(1)).alias("lines")) \
        .write.partitionBy("part").parquet(f"{root}/revenue_versions/merge={merge}")
    publish(spark, root, number, merge, last_day, touched)


def incremental_revenue_refresh(spark: SparkSession, data_dir: str, days_per_merge: int = 365,
                                out_dir: str | None = None) -> DataFrame:
    """Apply every pending daily load in day order; returns the customer-quarter table.

    Lines without a load time join the next load that is applied, as the oldest version of their id.
    """
    root = output_path(spark, "incremental_revenue", dataset_tag(data_dir), out_dir=out_dir)
    tx = transactions(spark, data_dir, LINE_COLUMNS).withColumn(
        "_day", F.date_format(utc_wall_clock("ingested_at", spark), "yyyy-MM-dd"))
    days = [r[0] for r in tx.where("_day IS NOT NULL").select("_day").distinct().orderBy("_day").collect()]
    last = max((m.batch for m in published_merges(spark, root) if m.batch), default="")
    pending = [d for d in days if d > last]
    undated = F.col("_day").isNull()
    for i in range(0, len(pending), days_per_merge):
        run = pending[i:i + days_per_merge]
        loaded = F.col("_day").between(run[0], run[-1])
        apply_loads(spark, tx.where(loaded | undated if i == 0 else loaded).drop("_day"), root, run[-1])
    if not days and not last and not tx.isEmpty():
        apply_loads(spark, tx.drop("_day"), root, "")
    return current_revenue(spark, root)
