"""Customer master jobs: current records, the transacting population, and profiles of
the master table (describe, distinct values, value counts, null shares, skewness,
correlation, text variants, column groups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.functions.columns import tidy_title
from crmscope.operators import profiling as prof
from crmscope.operators.dedup import current_records
from crmscope.session import output_path
from crmscope.sources import sinks
from crmscope.sources.tables import customers, transactions

# Columns of the customer master in table order, with their types.
CUSTOMER_SCHEMA = [
    ("customer_id", "bigint"), ("account_name", "string"), ("geo_id", "bigint"),
    ("industry_id", "bigint"), ("product_id", "bigint"), ("account_tier", "string"),
    ("contract_type", "string"), ("legal_entity_type", "string"), ("hq_vs_billing", "string"),
    ("csm_assigned", "string"), ("onboarding_completed", "string"),
    ("qbr_completed_last_6m", "string"), ("health_score", "string"),
    ("price_sensitivity", "string"), ("customer_since", "timestamp"), ("tenure_months", "double"),
    ("last_invoice_amount_usd", "double"), ("lifetime_revenue_usd", "double"),
    ("add_on_revenue_usd", "double"), ("next_quarter_revenue_usd", "double"),
    ("acv_local", "double"), ("acv_usd", "double"), ("subscription_value_local", "double"),
    ("daily_active_users", "double"), ("monthly_active_users", "double"),
    ("feature_adoption_pct", "double"), ("sessions_per_user_day", "double"),
    ("avg_session_minutes", "double"), ("integrations_count", "double"),
    ("custom_reports_count", "double"), ("automations_active", "double"),
    ("api_calls_monthly", "double"), ("mobile_users_pct", "double"), ("support_tickets", "double"),
    ("csat_score", "double"), ("nps_score", "double"), ("renewal_probability", "double"),
    ("renewal_risk_flag", "int"), ("churn", "int"), ("updated_at", "timestamp"),
]
CUSTOMER_COLUMNS = [c for c, _ in CUSTOMER_SCHEMA]
NUMERIC_COLUMNS = [c for c, t in CUSTOMER_SCHEMA if t in ("double", "int", "bigint")]
DOUBLE_COLUMNS = [c for c, t in CUSTOMER_SCHEMA if t == "double"]
TEXT_COLUMNS = [c for c, t in CUSTOMER_SCHEMA if t == "string"]
CATEGORICAL_COLUMNS = ["account_tier", "contract_type", "price_sensitivity", "health_score"]

# Correlation features, in report order.
CORRELATION_FEATURES = ["tenure_months", "daily_active_users", "monthly_active_users",
                        "feature_adoption_pct", "support_tickets", "csat_score", "nps_score",
                        "renewal_probability", "lifetime_revenue_usd", "churn"]

# Column groups of the segmentation extract.
SEGMENT_GROUPS = {
    "identity": ["customer_id"],
    "value": ["last_invoice_amount_usd", "lifetime_revenue_usd", "add_on_revenue_usd",
              "next_quarter_revenue_usd", "acv_local", "acv_usd", "subscription_value_local"],
    "engagement": ["daily_active_users", "monthly_active_users", "feature_adoption_pct",
                   "sessions_per_user_day", "avg_session_minutes", "integrations_count",
                   "custom_reports_count", "automations_active", "api_calls_monthly",
                   "mobile_users_pct"],
    "risk": ["support_tickets", "csat_score", "nps_score", "renewal_probability",
             "price_sensitivity", "renewal_risk_flag", "churn"],
}

CHURN_NULL_THRESHOLD = 0.6
SEGMENT_NULL_THRESHOLD = 0.4


def current(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Current record per customer over the given columns (all when None)."""
    cols = None
    if columns is not None:
        cols = list(dict.fromkeys(["customer_id", *columns, "updated_at"]))
    df = customers(spark, data_dir, cols)
    return current_records(df, columns=cols)


def current_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir)


def transacting_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null customer ids of the transactions (collapsed map-side first)."""
    return (transactions(spark, data_dir, ["customer_id"])
            .where(F.col("customer_id").isNotNull()).distinct())


def customers_with_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["customer_id", "account_tier", "price_sensitivity", "health_score",
            "lifetime_revenue_usd", "updated_at"]
    cur = current(spark, data_dir, cols)
    return cur.join(transacting_customer_ids(spark, data_dir), "customer_id", "left_semi").select(*cols)


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    df = customers(spark, data_dir)
    return prof.describe_numeric(df, prof.numeric_columns(df))


def text_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    df = customers(spark, data_dir)
    return prof.describe_text(df, prof.string_columns(df))


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.distinct_counts(customers(spark, data_dir))


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_counts(customers(spark, data_dir, CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS)


def numeric_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir)
    cols = prof.numeric_columns(cur, only_double=True)
    sk = prof.skewness_stats(cur, cols)
    return sk.select("column_name", F.col("n").cast("bigint").alias("n"), "skewness",
                     F.when(F.col("skewness") > 1, "log1p").when(F.col("skewness") > 0.5, "sqrt")
                     .otherwise("none").alias("transform"))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, CORRELATION_FEATURES)
    return prof.correlation_pairs(cur, CORRELATION_FEATURES)


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prof.null_profile(customers(spark, data_dir))
    return p.select("*", (F.col("null_share") < CHURN_NULL_THRESHOLD).alias("kept_for_churn"),
                    (F.col("null_share") < SEGMENT_NULL_THRESHOLD).alias("kept_for_segments"))


def category_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw categorical variant with its tidy form and occurrence count."""
    cols = ["account_tier", "contract_type", "health_score", "price_sensitivity"]
    c = prof.to_long(customers(spark, data_dir, cols), cols, "string")
    t = prof.to_long(transactions(spark, data_dir, ["sales_channel"]), ["sales_channel"], "string")
    counts = (c.unionByName(t).where(F.col("value").isNotNull())
              .groupBy("column_name", F.col("value").alias("raw_value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("column_name", "raw_value", tidy_title("raw_value").alias("cleaned_value"), "rows")


def segment_column_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one table per column group (each with the key) and the combined table.

    The master is scanned once: the combined projection is written first and the group
    tables are projections of that written table. A group none of whose columns exist
    is skipped.
    """
    df = customers(spark, data_dir)
    present = {g: [c for c in cols if c in df.columns] for g, cols in SEGMENT_GROUPS.items()}
    combined_cols = ["customer_id"] + [c for g, cols in present.items() if g != "identity" for c in cols]
    combined_path = output_path(spark, "segment_groups", "combined", out_dir=out_dir)
    sinks.write_table(df.select(*combined_cols), combined_path)
    combined = spark.read.parquet(combined_path)
    for g, cols in present.items():
        if not cols:
            continue
        keep = list(dict.fromkeys(["customer_id", *cols]))
        sinks.write_table(combined.select(*keep), output_path(spark, "segment_groups", g, out_dir=out_dir))
    return combined


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _current_sql(columns) -> str:
    cols = [c for c in columns if c not in ("customer_id", "updated_at")]
    sel = ",\n       ".join(f"max(c.{c}) AS {c}" for c in cols)
    return f"""
SELECT c.customer_id,
       {sel},
       max(c.updated_at) AS updated_at
FROM fact_customers c
JOIN (SELECT customer_id, max(updated_at) AS mu FROM fact_customers
      WHERE customer_id IS NOT NULL GROUP BY customer_id) m
  ON c.customer_id = m.customer_id AND c.updated_at = m.mu
GROUP BY c.customer_id
"""


# Current record per customer: latest updated_at, largest non-null value per column.
CURRENT_CUSTOMER_RECORDS_SQL = "SELECT " + ", ".join(CUSTOMER_COLUMNS) + " FROM (" + \
    _current_sql(CUSTOMER_COLUMNS) + ") t"

CUSTOMERS_WITH_TRANSACTIONS_SQL = "SELECT customer_id, account_tier, price_sensitivity, " \
    "health_score, lifetime_revenue_usd, updated_at FROM (" + _current_sql(CUSTOMER_COLUMNS) + \
    ") t WHERE customer_id IN (SELECT customer_id FROM fact_transactions WHERE customer_id IS NOT NULL)"

NUMERIC_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM fact_customers"
    for i, c in enumerate(NUMERIC_COLUMNS))
NUMERIC_DESCRIBE_SQL = ("SELECT column_name, count, mean, std, min, q25, median, q75, max FROM ("
                        + NUMERIC_DESCRIBE_SQL + ") ORDER BY pos")

TEXT_DESCRIBE_SQL = "SELECT column_name, count, \"unique\", top, freq FROM (" + "\nUNION ALL\n".join(
    f"""SELECT {i} AS pos, '{c}' AS column_name,
       (SELECT count({c}) FROM fact_customers) AS count,
       (SELECT count(DISTINCT {c}) FROM fact_customers) AS "unique",
       (SELECT {c} FROM fact_customers WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       (SELECT count(*) FROM fact_customers WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"""
    for i, c in enumerate(TEXT_COLUMNS)) + ") ORDER BY pos"

COLUMN_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, count(*) AS rows "
    f"FROM fact_customers" for c in CUSTOMER_COLUMNS)

CATEGORICAL_VALUE_COUNTS_SQL = """
WITH long AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, {c} AS value FROM fact_customers" for c in CATEGORICAL_COLUMNS) + """
), counts AS (
  SELECT column_name, value, count(*) AS rows FROM long GROUP BY column_name, value
)
SELECT column_name, value, rows,
       rows / sum(rows) OVER (PARTITION BY column_name) AS share,
       CASE WHEN value IS NOT NULL THEN
         rows / sum(CASE WHEN value IS NOT NULL THEN rows END) OVER (PARTITION BY column_name) END
         AS share_non_null,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST)
            AS INTEGER) AS rank
FROM counts
"""

NUMERIC_SKEWNESS_SQL = "WITH cur AS (" + _current_sql(CUSTOMER_COLUMNS) + ")\n" + \
    "SELECT column_name, n, skewness, CASE WHEN skewness > 1 THEN 'log1p' " \
    "WHEN skewness > 0.5 THEN 'sqrt' ELSE 'none' END AS transform FROM (" + "\nUNION ALL\n".join(
        f"""SELECT {i} AS pos, '{c}' AS column_name, count({c}) AS n,
       CASE WHEN count({c}) < 3 THEN NULL
            WHEN var_pop({c}) = 0 THEN 0.0
            ELSE sqrt(count({c}) * (count({c}) - 1)) / (count({c}) - 2)
                 * (avg(power({c} - m{i}, 3)) / power(var_pop({c}), 1.5)) END AS skewness
FROM cur, (SELECT avg({c}) AS m{i} FROM cur) a{i}"""
        for i, c in enumerate(DOUBLE_COLUMNS)) + ") ORDER BY pos"

FEATURE_CORRELATION_MATRIX_SQL = "WITH cur AS (" + _current_sql(CUSTOMER_COLUMNS) + ")\n" + \
    "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0
             AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN corr({a}, {b}) END AS r
FROM cur"""
        for i, a in enumerate(CORRELATION_FEATURES) for b in CORRELATION_FEATURES[i + 1:])

SPARSE_COLUMN_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) - count({c}) AS null_count,
       count(*) AS rows, (count(*) - count({c})) / count(*) AS null_share,
       (count(*) - count({c})) / count(*) < {CHURN_NULL_THRESHOLD} AS kept_for_churn,
       (count(*) - count({c})) / count(*) < {SEGMENT_NULL_THRESHOLD} AS kept_for_segments
FROM fact_customers""" for c, t in CUSTOMER_SCHEMA)

SEGMENT_COLUMN_GROUPS_SQL = "SELECT customer_id, " + ", ".join(
    c for g in ("value", "engagement", "risk") for c in SEGMENT_GROUPS[g]) + " FROM fact_customers"


def tidy_title_sql(expr: str) -> str:
    """DuckDB form of the text tidying rule (trim, title case after any non-letter)."""
    chars = f"string_split(lower(trim({expr})), '')"
    return (f"array_to_string(list_transform({chars}, lambda ch, i: CASE WHEN i = 1 OR NOT "
            f"regexp_matches({chars}[i - 1], '\\p{{L}}') THEN upper(ch) ELSE ch END), '')")


CATEGORY_TEXT_CLEANING_SQL = """
WITH long AS (
  SELECT 'account_tier' AS column_name, account_tier AS raw_value FROM fact_customers
  UNION ALL SELECT 'contract_type', contract_type FROM fact_customers
  UNION ALL SELECT 'health_score', health_score FROM fact_customers
  UNION ALL SELECT 'price_sensitivity', price_sensitivity FROM fact_customers
  UNION ALL SELECT 'sales_channel', sales_channel FROM fact_transactions
)
SELECT column_name, raw_value, """ + tidy_title_sql("raw_value") + """ AS cleaned_value, count(*) AS rows
FROM long WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value"""
