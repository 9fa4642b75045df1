"""Revenue jobs: raw invoice lines to clean lines, net USD revenue per customer and
quarter, customer totals, quarter totals and revenue per business dimension.

Plan shape: one Parquet scan of the few columns needed, one hash shuffle on
``transaction_id`` to keep the latest delivery of each line, then partial + final
aggregates on the report keys. A customer that holds a large share of all lines is
combined map-side before the aggregate shuffle, so no task receives its raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.functions.columns import (label_contains_any, label_quarter, label_well_formed, label_year,
                                        net_revenue, sum_or_zero)
from crmscope.operators.dedup import current_records, latest_per_key
from crmscope.session import output_path
from crmscope.sources import sinks
from crmscope.sources.tables import dimension, transactions, customers

LINE_COLUMNS = ["transaction_id", "customer_id", "fiscal_quarter",
                "transaction_amount_local", "fx_rate_to_usd", "discount_pct"]
REQUIRED = ["customer_id", "fiscal_quarter", "transaction_amount_local", "fx_rate_to_usd"]

# Expected input types of the columns the revenue job reads.
TRANSACTION_TYPES = {
    "transaction_id": "bigint", "customer_id": "bigint", "product_id": "bigint",
    "fiscal_quarter": "string", "transaction_amount_local": "double",
    "fx_rate_to_usd": "double", "discount_pct": "double", "ingested_at": "timestamp",
}


def coerce_transactions(df: DataFrame, columns) -> DataFrame:
    """Check the needed columns exist and bring them to their expected types.

    Text that does not parse becomes null (``try_cast``) instead of failing the job.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"transactions lack columns: {missing}")
    out = []
    types = dict(df.dtypes)
    for c in columns:
        want = TRANSACTION_TYPES.get(c)
        if want and types[c] != want:
            out.append(F.expr(f"try_cast(`{c}` as {want})").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def latest_lines(tx: DataFrame, extra=()) -> DataFrame:
    """Latest delivery of every transaction_id (re-deliveries carry a later ingested_at)."""
    cols = list(dict.fromkeys([*LINE_COLUMNS, *extra, "ingested_at"]))
    return latest_per_key(coerce_transactions(tx, cols), "transaction_id", "ingested_at")


def is_clean():
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_lines(tx: DataFrame, extra=()) -> DataFrame:
    """Deduplicated, validated lines with ``net_revenue_usd``."""
    latest = latest_lines(tx, extra)
    return (latest.where(is_clean())
            .select(*LINE_COLUMNS, *[c for c in extra if c not in LINE_COLUMNS],
                    net_revenue().alias("net_revenue_usd")))


def rejected_counts(tx: DataFrame) -> DataFrame:
    """Rows dropped for nulls, counted per missing column (a row may count under several)."""
    latest = latest_lines(tx)
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED]
    wide = latest.agg(F.count_if(~is_clean()).alias("rejected_rows"), *aggs)
    return wide.select(F.col("rejected_rows"),
                       F.explode(F.array(*[F.struct(F.lit(c).alias("missing_column"),
                                                    F.col(c).alias("rows")) for c in REQUIRED]))
                       .alias("r")).select("r.missing_column", "r.rows", "rejected_rows")


def _clean(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    cols = list(dict.fromkeys([*LINE_COLUMNS, *extra, "ingested_at"]))
    return clean_lines(transactions(spark, data_dir, cols), extra)


# ---------------------------------------------------------------- aggregates

def customer_quarter_from_lines(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("customer_id", "fiscal_quarter")
            .agg(sum_or_zero("net_revenue_usd").alias("revenue_usd"),
                 F.count(F.lit(1)).alias("lines")))


def customer_total_from_lines(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("customer_id")
            .agg(sum_or_zero("net_revenue_usd").alias("revenue_usd"),
                 F.count_distinct("fiscal_quarter").alias("quarters")))


def quarter_from_lines(lines: DataFrame) -> DataFrame:
    q = (lines.groupBy("fiscal_quarter")
         .agg(sum_or_zero("net_revenue_usd").alias("revenue_usd")))
    return order_quarters(q.select("fiscal_quarter", label_year().alias("year"),
                                   label_quarter().alias("quarter"), "revenue_usd"))


def order_quarters(df: DataFrame) -> DataFrame:
    """Order by year, then quarter, then label: Q1-2024 follows Q4-2023."""
    return df.orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last(),
                      F.col("fiscal_quarter").asc_nulls_last())


def restrict_years(df: DataFrame, years=(2023, 2024)) -> DataFrame:
    """Labels containing any of the years as text, anywhere (a null label never matches)."""
    return df.where(label_contains_any("fiscal_quarter", years))


# ---------------------------------------------------------------- queries

def clean_transaction_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean lines, written as a table, with a side report of rejected rows by column."""
    tx = transactions(spark, data_dir, [*LINE_COLUMNS, "ingested_at"])
    lines = clean_lines(tx)
    path = output_path(spark, "clean_transaction_lines", out_dir=out_dir)
    sinks.write_table(lines, path)
    sinks.write_table(rejected_counts(tx), output_path(spark, "clean_transaction_rejects",
                                                      out_dir=out_dir), partitions=1)
    return spark.read.parquet(path)


def customer_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_quarter_from_lines(_clean(spark, data_dir))


def customer_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_total_from_lines(_clean(spark, data_dir))


def quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_from_lines(_clean(spark, data_dir))


def quarter_revenue_2023_2024(spark: SparkSession, data_dir: str, years=(2023, 2024)) -> DataFrame:
    lines = restrict_years(_clean(spark, data_dir), years)
    return quarter_from_lines(lines)


def quarter_trend(spark: SparkSession, data_dir: str, years=(2023, 2024)) -> DataFrame:
    """Revenue and distinct paying customers per (year, quarter) of the chosen years."""
    lines = _clean(spark, data_dir).select(
        label_year().alias("year"), label_quarter().alias("quarter"),
        "customer_id", "net_revenue_usd")
    lines = lines.where(F.col("year").isin(list(years)))
    out = (lines.groupBy("year", "quarter")
           .agg(sum_or_zero("net_revenue_usd").alias("revenue_usd"),
                F.count_distinct("customer_id").alias("customers")))
    return out.orderBy(F.col("year"), F.col("quarter").asc_nulls_last())


def quarter_label_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label (null included) with parsed parts, a format check and row count."""
    tx = transactions(spark, data_dir, ["fiscal_quarter"])
    return (tx.groupBy("fiscal_quarter").agg(F.count(F.lit(1)).alias("rows"))
            .select("fiscal_quarter", label_year().alias("year"), label_quarter().alias("quarter"),
                    F.coalesce(label_well_formed(), F.lit(False)).alias("well_formed"), "rows"))


def revenue_from_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per quarter of lines that state no amount, taken as quantity * unit price.

    These lines are not clean, so no other revenue table holds them; this one shows what is
    missing there. Lines that also lack a customer, quarter, rate, quantity or price stay out.
    """
    extra = ("quantity", "unit_price")
    latest = latest_lines(transactions(spark, data_dir, [*LINE_COLUMNS, *extra, "ingested_at"]), extra)
    priced = latest.where("transaction_amount_local is null").withColumn(
        "transaction_amount_local", F.col("quantity") * F.col("unit_price")).where(is_clean())
    return priced.groupBy("fiscal_quarter").agg(sum_or_zero(net_revenue()).alias("revenue_usd"), F.count(F.lit(1)).alias("lines"))


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year, customer region, industry sector and product family, one long table.

    The dimension tables are tiny and fixed-size, so they are broadcast; the customer
    records are keyed by customer and joined by a shuffle join whose size grows with
    customers, never broadcast blindly.
    """
    lines = _clean(spark, data_dir, extra=("product_id",))
    cust = current_records(customers(spark, data_dir, ["customer_id", "geo_id", "industry_id", "updated_at"]),
                           columns=["customer_id", "geo_id", "industry_id", "updated_at"])
    geo = dimension(spark, data_dir, "dim_geography", ["geo_id", "region"])
    ind = dimension(spark, data_dir, "dim_industry", ["industry_id", "sector"])
    prod = dimension(spark, data_dir, "dim_product", ["product_id", "product_family"])
    cust_dims = (cust.join(F.broadcast(geo), "geo_id", "left")
                 .join(F.broadcast(ind), "industry_id", "left")
                 .select("customer_id", "region", "sector"))
    # Pre-aggregate lines to (customer, year, product) before joining customer attributes:
    # the join input then shrinks to distinct combinations, and a hot customer is one row
    # per year and product instead of all its lines.
    per_cust = (lines.join(F.broadcast(prod), "product_id", "left")
                .groupBy("customer_id", label_year().alias("year"), "product_family")
                .agg(F.sum("net_revenue_usd").alias("rev"), F.count(F.lit(1)).alias("n")))
    wide = per_cust.join(cust_dims, "customer_id", "left")
    stacked = wide.select(
        "rev", "n",
        F.explode(F.array(
            F.struct(F.lit("year").alias("dimension"), F.col("year").cast("string").alias("value")),
            F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
            F.struct(F.lit("sector").alias("dimension"), F.col("sector").alias("value")),
            F.struct(F.lit("product_family").alias("dimension"), F.col("product_family").alias("value")),
        )).alias("d"))
    return (stacked.where(F.col("d.value").isNotNull())
            .groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
            .agg(sum_or_zero("rev").alias("revenue_usd"), F.sum("n").cast("bigint").alias("lines")))


def revenue_summary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        years=(2023, 2024)) -> DataFrame:
    """Whole revenue job: every table written once, all derived from the written lines.

    Each table is written with overwrite and the next step reads the written table, so
    a rerun after a stop rebuilds the same tables and a lost executor never forces a
    recomputation from the raw scan.
    """
    tx = transactions(spark, data_dir, [*LINE_COLUMNS, "ingested_at"])

    def root(name):
        return output_path(spark, "revenue", name, out_dir=out_dir)

    lines_path = root("clean_lines")
    sinks.write_table(clean_lines(tx), lines_path)
    lines = spark.read.parquet(lines_path)
    cq_path = root("customer_quarter_revenue")
    sinks.write_table(customer_quarter_from_lines(lines), cq_path)
    cq = spark.read.parquet(cq_path)
    sinks.write_table(cq.groupBy("customer_id").agg(F.sum("revenue_usd").alias("revenue_usd"),
                                                   F.count(F.lit(1)).alias("quarters")),
                      root("customer_total_revenue"))
    quarters = (cq.groupBy("fiscal_quarter").agg(F.sum("revenue_usd").alias("revenue_usd"))
                .select("fiscal_quarter", label_year().alias("year"),
                        label_quarter().alias("quarter"), "revenue_usd"))
    sinks.write_table(order_quarters(quarters), root("quarter_revenue"), partitions=1)
    sinks.write_table(order_quarters(restrict_years(quarters, years)),
                      root("quarter_revenue_2023_2024"), partitions=1)
    return cq.select("customer_id", "fiscal_quarter", "revenue_usd")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Clean lines: latest delivery per transaction_id, required columns non-null.
CLEAN_LINES_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM fact_transactions) t WHERE rn = 1
)
SELECT transaction_id, customer_id, fiscal_quarter, transaction_amount_local, fx_rate_to_usd,
       discount_pct,
       transaction_amount_local * fx_rate_to_usd * (1 - discount_pct / 100) AS net_revenue_usd
FROM latest
WHERE customer_id IS NOT NULL AND fiscal_quarter IS NOT NULL
  AND transaction_amount_local IS NOT NULL AND fx_rate_to_usd IS NOT NULL
"""

_WITH_LINES = "WITH lines AS (" + CLEAN_LINES_SQL + ")\n"

CUSTOMER_QUARTER_REVENUE_SQL = _WITH_LINES + """
SELECT customer_id, fiscal_quarter, coalesce(sum(net_revenue_usd), 0) AS revenue_usd,
       count(*) AS lines
FROM lines GROUP BY customer_id, fiscal_quarter
"""

CUSTOMER_TOTAL_REVENUE_SQL = _WITH_LINES + """
SELECT customer_id, coalesce(sum(net_revenue_usd), 0) AS revenue_usd,
       count(DISTINCT fiscal_quarter) AS quarters
FROM lines GROUP BY customer_id
"""

QUARTER_REVENUE_SQL = _WITH_LINES + """
SELECT fiscal_quarter,
       CASE WHEN regexp_full_match(right(fiscal_quarter, 4), '[0-9]{4}')
            THEN CAST(right(fiscal_quarter, 4) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(substr(fiscal_quarter, 2, 1), '[0-9]')
            THEN CAST(substr(fiscal_quarter, 2, 1) AS INTEGER) END AS quarter,
       coalesce(sum(net_revenue_usd), 0) AS revenue_usd
FROM lines GROUP BY fiscal_quarter
ORDER BY year NULLS LAST, quarter NULLS LAST, fiscal_quarter
"""

QUARTER_REVENUE_2023_2024_SQL = _WITH_LINES + """
SELECT fiscal_quarter,
       CAST(right(fiscal_quarter, 4) AS INTEGER) AS year,
       CASE WHEN regexp_full_match(substr(fiscal_quarter, 2, 1), '[0-9]')
            THEN CAST(substr(fiscal_quarter, 2, 1) AS INTEGER) END AS quarter,
       coalesce(sum(net_revenue_usd), 0) AS revenue_usd
FROM lines
WHERE fiscal_quarter LIKE '%2023%' OR fiscal_quarter LIKE '%2024%'
GROUP BY fiscal_quarter
ORDER BY year, quarter NULLS LAST, fiscal_quarter
"""

REVENUE_FROM_UNIT_PRICES_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM fact_transactions) t WHERE rn = 1)
SELECT fiscal_quarter, coalesce(sum(quantity * unit_price * fx_rate_to_usd * (1 - discount_pct / 100)), 0) AS revenue_usd,
       count(*) AS lines
FROM latest
WHERE transaction_amount_local IS NULL AND customer_id IS NOT NULL AND fiscal_quarter IS NOT NULL
  AND fx_rate_to_usd IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
GROUP BY fiscal_quarter
"""

QUARTER_TREND_SQL = _WITH_LINES + """
SELECT CAST(right(fiscal_quarter, 4) AS INTEGER) AS year,
       CASE WHEN regexp_full_match(substr(fiscal_quarter, 2, 1), '[0-9]')
            THEN CAST(substr(fiscal_quarter, 2, 1) AS INTEGER) END AS quarter,
       coalesce(sum(net_revenue_usd), 0) AS revenue_usd,
       count(DISTINCT customer_id) AS customers
FROM lines
WHERE regexp_full_match(right(fiscal_quarter, 4), '[0-9]{4}')
  AND CAST(right(fiscal_quarter, 4) AS INTEGER) IN (2023, 2024)
GROUP BY 1, 2 ORDER BY 1, 2
"""

QUARTER_LABEL_PARSE_SQL = """
SELECT fiscal_quarter,
       CASE WHEN regexp_full_match(right(fiscal_quarter, 4), '[0-9]{4}')
            THEN CAST(right(fiscal_quarter, 4) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(substr(fiscal_quarter, 2, 1), '[0-9]')
            THEN CAST(substr(fiscal_quarter, 2, 1) AS INTEGER) END AS quarter,
       coalesce(regexp_full_match(fiscal_quarter, 'Q[1-4]-[0-9]{4}'), false) AS well_formed,
       count(*) AS rows
FROM fact_transactions GROUP BY fiscal_quarter
"""

REVENUE_BY_DIMENSION_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM fact_transactions) t WHERE rn = 1
), lines AS (
  SELECT customer_id, product_id, fiscal_quarter,
         transaction_amount_local * fx_rate_to_usd * (1 - discount_pct / 100) AS net_revenue_usd
  FROM latest
  WHERE customer_id IS NOT NULL AND fiscal_quarter IS NOT NULL
    AND transaction_amount_local IS NOT NULL AND fx_rate_to_usd IS NOT NULL
), cur AS (
  SELECT customer_id, max(geo_id) AS geo_id, max(industry_id) AS industry_id
  FROM (SELECT *, max(updated_at) OVER (PARTITION BY customer_id) AS mu
        FROM fact_customers WHERE customer_id IS NOT NULL) c
  WHERE updated_at = mu GROUP BY customer_id
), wide AS (
  SELECT l.net_revenue_usd,
         CAST(CASE WHEN regexp_full_match(right(l.fiscal_quarter, 4), '[0-9]{4}')
              THEN CAST(right(l.fiscal_quarter, 4) AS INTEGER) END AS VARCHAR) AS year,
         g.region, i.sector, p.product_family
  FROM lines l
  LEFT JOIN cur ON cur.customer_id = l.customer_id
  LEFT JOIN dim_geography g ON g.geo_id = cur.geo_id
  LEFT JOIN dim_industry i ON i.industry_id = cur.industry_id
  LEFT JOIN dim_product p ON p.product_id = l.product_id
), long AS (
  SELECT 'year' AS dimension, year AS value, net_revenue_usd FROM wide
  UNION ALL SELECT 'region', region, net_revenue_usd FROM wide
  UNION ALL SELECT 'sector', sector, net_revenue_usd FROM wide
  UNION ALL SELECT 'product_family', product_family, net_revenue_usd FROM wide
)
SELECT dimension, value, coalesce(sum(net_revenue_usd), 0) AS revenue_usd, count(*) AS lines
FROM long WHERE value IS NOT NULL GROUP BY dimension, value
"""

REVENUE_SUMMARY_JOB_SQL = _WITH_LINES + """
SELECT customer_id, fiscal_quarter, coalesce(sum(net_revenue_usd), 0) AS revenue_usd
FROM lines GROUP BY customer_id, fiscal_quarter
"""
