"""Churn preparation and rule-based evaluation jobs.

The churn table is the eleven churn columns of the customer master. Cleaning drops
unlabelled rows, fills gaps with exact medians and modes, tidies text and removes
exact repeats; skew reduction and outlier caps are fitted once and kept as a small
table so they apply unchanged to other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import adoption_score, rule_churn
from crmscope.operators import encoding as enc
from crmscope.operators.metrics import classification_metrics, roc_auc
from crmscope.operators.profiling import equal_width_bins
from crmscope.operators.sampling import stratified_split
from crmscope.plans.customers import current, tidy_title_sql
from crmscope.session import output_path
from crmscope.sources import sinks
from crmscope.sources.tables import customers

# The churn table's columns, in order.
CHURN_COLUMNS = ["customer_id", "tenure_months", "account_tier", "contract_type", "renewal_probability",
                 "daily_active_users", "feature_adoption_pct", "support_tickets", "csat_score",
                 "nps_score", "churn"]
CHURN_NUMERIC = ["tenure_months", "renewal_probability", "daily_active_users", "feature_adoption_pct",
                 "support_tickets", "csat_score", "nps_score"]
CHURN_TEXT = ["account_tier", "contract_type"]

# Feature adoption bands: upper bounds (inclusive) and names; 0 and out-of-range are null.
ADOPTION_BANDS = [(25.0, "Low"), (50.0, "Medium"), (75.0, "High"), (100.0, "Very High")]


def churn_input(df: DataFrame) -> DataFrame:
    """The churn columns with their model types."""
    return df.select(F.col("customer_id").cast("bigint"),
                     *[F.col(c).cast("double") if c in CHURN_NUMERIC else F.col(c) for c in CHURN_COLUMNS[1:-1]],
                     F.col("churn").cast("int"))


def clean_churn_table(df: DataFrame) -> tuple[DataFrame, enc.Imputer]:
    """Labelled rows, gaps filled, text tidied, exact repeats removed."""
    labelled = churn_input(df).where(F.col("customer_id").isNotNull() & F.col("churn").isNotNull())
    imp = enc.fit_imputer(labelled, numeric=CHURN_NUMERIC, text=CHURN_TEXT)
    cleaned = enc.tidy_text(imp.apply(labelled), CHURN_TEXT).dropDuplicates()
    return cleaned.select(*CHURN_COLUMNS), imp


def churn_table_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    cleaned, _ = clean_churn_table(customers(spark, data_dir, CHURN_COLUMNS))
    path = output_path(spark, "churn", "cleaned", out_dir=out_dir)
    sinks.write_table(cleaned, path)
    return spark.read.parquet(path)


def churn_skew_and_caps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Skew transforms and IQR caps fitted over the cleaned table, applied to its rows.

    The fitted decisions and bounds are written as a table (one row per feature).
    """
    cleaned = churn_table_cleaning(spark, data_dir, out_dir)
    fitted = enc.fit_skew_caps(cleaned, CHURN_NUMERIC)
    params = spark.createDataFrame(fitted.to_rows(), "feature string, skewness double, transform string, "
                                                     "low double, high double")
    sinks.write_table(params, output_path(spark, "churn", "skew_caps", out_dir=out_dir), partitions=1)
    return fitted.apply(cleaned)


ENGAGEMENT_NUMERIC = ["activity_ratio", "engagement_score", "low_adoption", "adoption_x_dau"]
ENGAGEMENT_TEXT = ["adoption_level"]


def adoption_level(adoption="feature_adoption_pct"):
    x = F.col(adoption)
    expr = F.lit(None).cast("string")
    for hi, name in reversed(ADOPTION_BANDS):
        expr = F.when((x > 0) & (x <= hi), F.lit(name)).otherwise(expr)
    return expr


def with_engagement(cur: DataFrame) -> DataFrame:
    """``cur`` with engagement features from its raw usage values; the table-wide max is a
    one-row aggregate whose single value becomes a literal of the projection."""
    mx = cur.agg(F.max("daily_active_users")).first()[0]
    dau, ad = F.col("daily_active_users"), F.col("feature_adoption_pct")
    ratio = dau / F.lit(mx) if mx else F.lit(None).cast("double")
    return cur.select(
        "*", ratio.alias("activity_ratio"),
        (0.6 * ad + 0.4 * dau).alias("engagement_score"),
        F.when(ad < 30, 1).when(ad >= 30, 0).cast("int").alias("low_adoption"),
        (ad * dau).alias("adoption_x_dau"), adoption_level().alias("adoption_level"))


def churn_engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    usage = current(spark, data_dir, ["daily_active_users", "feature_adoption_pct"])
    return with_engagement(usage).select("customer_id", *ENGAGEMENT_NUMERIC, *ENGAGEMENT_TEXT)


def churn_rule_label(spark: SparkSession, data_dir: str, dau_threshold: float = 20.0,
                     adoption_threshold: float = 30.0) -> DataFrame:
    cur = current(spark, data_dir, ["daily_active_users", "feature_adoption_pct", "churn"])
    return cur.select("customer_id", rule_churn(dau_threshold=dau_threshold,
                                                adoption_threshold=adoption_threshold).alias("churn_rule"),
                      F.col("churn").cast("int"))


def labelled_current(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return current(spark, data_dir, list(dict.fromkeys([*columns, "churn"]))).where(F.col("churn").isNotNull())


def churn_class_balance(spark: SparkSession, data_dir: str, threshold: float = 0.4) -> DataFrame:
    lab = labelled_current(spark, data_dir, [])
    per = lab.groupBy("churn").agg(F.count(F.lit(1)).alias("customers"))
    # One row per class: the totals are windows over at most a handful of rows.
    all_ = Window.partitionBy()
    shares = per.select(F.col("churn").cast("int"), "customers",
                        (F.col("customers") / F.sum("customers").over(all_)).alias("share"))
    return shares.select("churn", "customers", "share",
                         (F.min("share").over(all_) < threshold).alias("needs_rebalance"))


def churn_rule_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_current(spark, data_dir, ["daily_active_users", "feature_adoption_pct"])
    return classification_metrics(lab.withColumn("prediction", rule_churn()), "prediction", "churn")


def churn_score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_current(spark, data_dir, ["feature_adoption_pct"]) \
        .where(F.col("feature_adoption_pct").isNotNull())
    return roc_auc(lab.withColumn("score", adoption_score()), "score", "churn")


def churn_pair_density_by_class(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    lab = labelled_current(spark, data_dir, ["daily_active_users", "feature_adoption_pct"]).where(
        F.col("daily_active_users").isNotNull() & F.col("feature_adoption_pct").isNotNull())
    d0, d1, a0, a1 = lab.agg(F.min("daily_active_users"), F.max("daily_active_users"),
                             F.min("feature_adoption_pct"), F.max("feature_adoption_pct")).first()
    if d0 is None:
        return lab.select(F.col("churn").cast("int"), F.lit(1).alias("dau_bin"), F.lit(1).alias("adoption_bin"),
                          F.lit(0).cast("bigint").alias("customers")).limit(0)
    b = lab.select(
        F.col("churn").cast("int"),
        equal_width_bins(F.col("daily_active_users"), F.lit(d0), F.lit(d1), bins).alias("dau_bin"),
        equal_width_bins(F.col("feature_adoption_pct"), F.lit(a0), F.lit(a1), bins).alias("adoption_bin"))
    return b.groupBy("churn", "dau_bin", "adoption_bin").agg(F.count(F.lit(1)).alias("customers"))


def churn_stratified_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                           seed: int = 42) -> DataFrame:
    lab = labelled_current(spark, data_dir, []).select("customer_id", F.col("churn").cast("int"))
    return stratified_split(lab, "churn", "customer_id", test_fraction, seed) \
        .select("customer_id", "churn", "split")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _cur(cols) -> str:
    sel = ", ".join(f"max(c.{c}) AS {c}" for c in cols)
    return f"""cur AS (
  SELECT c.customer_id, {sel}
  FROM fact_customers c
  JOIN (SELECT customer_id, max(updated_at) AS mu FROM fact_customers
        WHERE customer_id IS NOT NULL GROUP BY customer_id) m
    ON c.customer_id = m.customer_id AND c.updated_at = m.mu
  GROUP BY c.customer_id)"""


_RULE = ("CASE WHEN coalesce(daily_active_users < 20, false) OR coalesce(feature_adoption_pct < 30, false) "
         "THEN 1 ELSE 0 END")

CHURN_RULE_LABEL_SQL = "WITH " + _cur(["daily_active_users", "feature_adoption_pct", "churn"]) + f"""
SELECT customer_id, {_RULE} AS churn_rule, churn FROM cur"""

CHURN_ENGAGEMENT_FEATURES_SQL = "WITH " + _cur(["daily_active_users", "feature_adoption_pct"]) + """
SELECT customer_id,
       CASE WHEN mx <> 0 THEN daily_active_users / mx END AS activity_ratio,
       0.6 * feature_adoption_pct + 0.4 * daily_active_users AS engagement_score,
       CASE WHEN feature_adoption_pct < 30 THEN 1 WHEN feature_adoption_pct >= 30 THEN 0 END AS low_adoption,
       feature_adoption_pct * daily_active_users AS adoption_x_dau,
       CASE WHEN feature_adoption_pct > 0 AND feature_adoption_pct <= 25 THEN 'Low'
            WHEN feature_adoption_pct > 25 AND feature_adoption_pct <= 50 THEN 'Medium'
            WHEN feature_adoption_pct > 50 AND feature_adoption_pct <= 75 THEN 'High'
            WHEN feature_adoption_pct > 75 AND feature_adoption_pct <= 100 THEN 'Very High' END AS adoption_level
FROM cur, (SELECT max(daily_active_users) AS mx FROM cur) m"""

CHURN_CLASS_BALANCE_SQL = "WITH " + _cur(["churn"]) + """,
per AS (SELECT churn, count(*) AS customers FROM cur WHERE churn IS NOT NULL GROUP BY churn),
sh AS (SELECT churn, customers, customers / sum(customers) OVER () AS share FROM per)
SELECT churn, customers, share, min(share) OVER () < 0.4 AS needs_rebalance FROM sh"""

CHURN_RULE_CLASSIFICATION_METRICS_SQL = "WITH " + _cur(["daily_active_users", "feature_adoption_pct", "churn"]) + f""",
p AS (SELECT {_RULE} AS pred, churn FROM cur WHERE churn IS NOT NULL),
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE pred = 1 AND churn = 1) AS tp,
             count(*) FILTER (WHERE pred = 1 AND churn = 0) AS fp,
             count(*) FILTER (WHERE pred = 0 AND churn = 1) AS fn,
             count(*) FILTER (WHERE pred = 0 AND churn = 0) AS tn FROM p)
SELECT n, tp, fp, fn, tn,
       CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

CHURN_SCORE_ROC_AUC_SQL = "WITH " + _cur(["feature_adoption_pct", "churn"]) + """,
s AS (SELECT 1 - feature_adoption_pct / 100 AS score, churn FROM cur
      WHERE churn IS NOT NULL AND feature_adoption_pct IS NOT NULL),
pos AS (SELECT score FROM s WHERE churn = 1), neg AS (SELECT score FROM s WHERE churn = 0)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
       (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
        FROM pos p, neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) AS roc_auc"""

CHURN_PAIR_DENSITY_BY_CLASS_SQL = "WITH " + _cur(["daily_active_users", "feature_adoption_pct", "churn"]) + """,
l AS (SELECT * FROM cur WHERE churn IS NOT NULL AND daily_active_users IS NOT NULL
      AND feature_adoption_pct IS NOT NULL),
r AS (SELECT min(daily_active_users) d0, max(daily_active_users) d1,
             min(feature_adoption_pct) a0, max(feature_adoption_pct) a1 FROM l)
SELECT churn,
       CAST(CASE WHEN d1 = d0 THEN 1 ELSE least(greatest(floor((daily_active_users - d0) / ((d1 - d0) / 10.0)) + 1, 1), 10) END AS INTEGER) AS dau_bin,
       CAST(CASE WHEN a1 = a0 THEN 1 ELSE least(greatest(floor((feature_adoption_pct - a0) / ((a1 - a0) / 10.0)) + 1, 1), 10) END AS INTEGER) AS adoption_bin,
       count(*) AS customers
FROM l, r GROUP BY 1, 2, 3"""

_LABELLED = """lab AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id, """ + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" if c in CHURN_NUMERIC else c for c in CHURN_COLUMNS[1:-1]) + """,
         CAST(churn AS INTEGER) AS churn
  FROM fact_customers WHERE customer_id IS NOT NULL AND churn IS NOT NULL)"""

CHURN_TABLE_CLEANING_SQL = "WITH " + _LABELLED + """,
med AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in CHURN_NUMERIC) + """ FROM lab),
""" + ",\n".join(
    f"""mode_{c} AS (SELECT coalesce((SELECT {c} FROM lab WHERE {c} IS NOT NULL GROUP BY {c}
                 ORDER BY count(*) DESC, {c} LIMIT 1), 'Unknown') AS v_{c})""" for c in CHURN_TEXT) + """,
filled AS (
  SELECT customer_id, """ + ", ".join(
    f"coalesce({c}, m_{c}) AS {c}" if c in CHURN_NUMERIC else f"coalesce({c}, v_{c}) AS {c}"
    for c in CHURN_COLUMNS[1:-1]) + """, churn
  FROM lab, med, """ + ", ".join(f"mode_{c}" for c in CHURN_TEXT) + """)
SELECT DISTINCT customer_id, """ + ", ".join(
    tidy_title_sql(c) + f" AS {c}" if c in CHURN_TEXT else c for c in CHURN_COLUMNS[1:-1]) + """, churn
FROM filled"""
