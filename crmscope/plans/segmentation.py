"""Segmentation jobs: encodings and derived measures of the customer master, the
standardized feature matrix, k-means with a k sweep, validity indices, a Ward
hierarchy, cluster profiles and seeded customer samples.

Validity-index queries use a rule-based stand-in clustering (the ordinal tier code)
over three standardized features, so that their values are exactly checkable; the
same operators score the fitted k-means labels.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import (LOW_MEDIUM_HIGH, ordinal_code, sum_or_zero, tidy_title, tier_code,
                                        zero_if_null)
from crmscope.operators import clustering as cl
from crmscope.operators import encoding as enc
from crmscope.operators.sampling import exact_fraction, exact_n
from crmscope.plans.customers import SEGMENT_GROUPS, SEGMENT_NULL_THRESHOLD, current, transacting_customer_ids
from crmscope.plans.revenue import CUSTOMER_TOTAL_REVENUE_SQL, customer_total_revenue
from crmscope.session import ensure_checkpoint_dir, output_path
from crmscope.sources import sinks
from crmscope.sources.tables import customers

NOMINAL_COLUMNS = ["contract_type", "legal_entity_type", "hq_vs_billing", "csm_assigned",
                   "onboarding_completed", "qbr_completed_last_6m"]
ORDINAL_COLUMNS = {"account_tier": "tier_code", "price_sensitivity": "price_sensitivity_code",
                   "health_score": "health_score_code"}
SCALED_COLUMNS = ["lifetime_revenue_usd", "acv_usd", "daily_active_users", "monthly_active_users",
                  "feature_adoption_pct", "support_tickets", "csat_score", "nps_score", "renewal_probability"]
PROFILE_COLUMNS = ["lifetime_revenue_usd", "acv_usd", "daily_active_users", "feature_adoption_pct",
                   "support_tickets", "csat_score", "nps_score", "renewal_probability", "churn"]
REPORT_MEASURES = ["engagement_score", "revenue_level", "churn_risk_score", "support_dependency"]
REPORT_COLUMNS = ["daily_active_users", "feature_adoption_pct", "lifetime_revenue_usd", "renewal_probability", "support_tickets"]
# The three standardized coordinates of the stand-in clustering and density clusters.
POINT_COORDS = ["feature_adoption_pct", "renewal_probability", "csat_score"]
MEASURE_INPUTS = ["daily_active_users", "monthly_active_users", "sessions_per_user_day",
                  "feature_adoption_pct", "lifetime_revenue_usd", "add_on_revenue_usd",
                  "renewal_probability", "renewal_risk_flag", "price_sensitivity", "support_tickets",
                  "csat_score", "nps_score"]
MEASURE_COLUMNS = ["engagement_ratio", "sessions_per_month", "engagement_score", "revenue_per_user",
                   "addon_revenue_ratio", "revenue_level", "renewal_risk_score", "churn_risk_score",
                   "ticket_rate", "support_dependency"]


def segment_ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, list(ORDINAL_COLUMNS))
    return cur.select("customer_id", tier_code("account_tier").alias("tier_code"),
                      ordinal_code("price_sensitivity", LOW_MEDIUM_HIGH).alias("price_sensitivity_code"),
                      ordinal_code("health_score", LOW_MEDIUM_HIGH).alias("health_score_code"))


def categorical_level_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of each nominal column in code-point order, with code and customer count."""
    from crmscope.operators.profiling import to_long
    from pyspark.sql import Window
    cur = current(spark, data_dir, NOMINAL_COLUMNS)
    counts = (to_long(cur, NOMINAL_COLUMNS, "string").where(F.col("value").isNotNull())
              .groupBy("column_name", F.col("value").alias("level")).agg(F.count(F.lit(1)).alias("customers")))
    w = Window.partitionBy("column_name").orderBy("level")
    return counts.select("column_name", "level", (F.row_number().over(w) - 1).cast("int").alias("code"),
                         ((F.row_number().over(w) - 1) == 0).alias("dropped"), "customers")


def _in(df: DataFrame, c: str):
    return zero_if_null(c) if c in df.columns else F.lit(0.0)


def engagement_measures(df: DataFrame) -> DataFrame:
    """Derived measures; inputs become 0 when null, a zero divisor gives null."""
    dau, mau = _in(df, "daily_active_users"), _in(df, "monthly_active_users")
    spd, ad = _in(df, "sessions_per_user_day"), _in(df, "feature_adoption_pct")
    life, addon = _in(df, "lifetime_revenue_usd"), _in(df, "add_on_revenue_usd")
    rp, rf = _in(df, "renewal_probability"), _in(df, "renewal_risk_flag")
    tickets, csat, nps = _in(df, "support_tickets"), _in(df, "csat_score"), _in(df, "nps_score")
    price = ordinal_code("price_sensitivity", LOW_MEDIUM_HIGH) if "price_sensitivity" in df.columns else F.lit(0)

    def div(a, b):
        return F.when(b != 0, a / b)

    er = div(dau, mau)
    spm = div(F.lit(30.0) * spd, mau)
    rpu = div(life, mau)
    arr = div(addon, life)
    rrs = F.lit(1.0) - rp + rf
    tr = div(tickets, mau)
    return df.select(
        "customer_id", er.alias("engagement_ratio"), spm.alias("sessions_per_month"),
        (0.4 * er + 0.3 * spm + 0.3 * ad).alias("engagement_score"),
        rpu.alias("revenue_per_user"), arr.alias("addon_revenue_ratio"),
        (F.coalesce(rpu, F.lit(0.0)) + F.coalesce(arr, F.lit(0.0))).alias("revenue_level"),
        rrs.alias("renewal_risk_score"), (rrs + price).alias("churn_risk_score"),
        tr.alias("ticket_rate"), (F.coalesce(tr, F.lit(0.0)) + csat + nps).alias("support_dependency"))


def segment_engagement_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_measures(current(spark, data_dir, MEASURE_INPUTS))


def segment_feature_scaling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardized measures; the fitted means and deviations are written as a table."""
    cur = current(spark, data_dir, SCALED_COLUMNS).select("customer_id", *SCALED_COLUMNS)
    scaler = enc.fit_scaler(cur, SCALED_COLUMNS)
    params = spark.createDataFrame(scaler.to_rows(), "feature string, mean double, sd double")
    sinks.write_table(params, output_path(spark, "segments", "scaler", out_dir=out_dir), partitions=1)
    return scaler.apply(cur)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, ["account_tier", *PROFILE_COLUMNS])
    return cur.groupBy(tier_code("account_tier").alias("cluster")).agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in PROFILE_COLUMNS]) \
        .orderBy("cluster")


def stand_in_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers with the three coordinates present, standardized, with tier-code cluster."""
    cur = current(spark, data_dir, [*POINT_COORDS, "account_tier"])
    pts = cur.where(F.col(POINT_COORDS[0]).isNotNull() & F.col(POINT_COORDS[1]).isNotNull() &
                    F.col(POINT_COORDS[2]).isNotNull())
    pts = pts.select("customer_id", *POINT_COORDS, tier_code("account_tier").alias("cluster"))
    return cl.standardize(pts, POINT_COORDS)


def cluster_silhouette(spark: SparkSession, data_dir: str, reference_size: int = cl.REFERENCE_MEMBERS) -> DataFrame:
    return cl.silhouette(stand_in_points(spark, data_dir), POINT_COORDS, "cluster", "customer_id",
                         reference_size=reference_size)


def cluster_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.davies_bouldin(stand_in_points(spark, data_dir), POINT_COORDS, "cluster")


def cluster_calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.calinski_harabasz(stand_in_points(spark, data_dir), POINT_COORDS, "cluster")


def dbscan_segments(spark: SparkSession, data_dir: str, eps: float = 0.5, min_points: int = 10,
                    out_dir: str | None = None) -> DataFrame:
    """Density clusters of the standardized points; cluster sizes (noise included) are written."""
    from crmscope.operators.density import cluster_sizes, dbscan
    pts = stand_in_points(spark, data_dir).select("customer_id", *POINT_COORDS)
    labels = dbscan(pts, "customer_id", POINT_COORDS, eps, min_points)
    path = output_path(spark, "segments", "dbscan_labels", out_dir=out_dir)
    sinks.write_table(labels, path)
    labels = spark.read.parquet(path)
    sinks.write_table(cluster_sizes(labels), output_path(spark, "segments", "dbscan_sizes", out_dir=out_dir),
                      partitions=1)
    return labels


def customer_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers(spark, data_dir, ["customer_id"]).where(F.col("customer_id").isNotNull()).distinct()


def customer_sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                             seed: int = 42) -> DataFrame:
    return exact_fraction(customer_population(spark, data_dir), "customer_id", fraction, seed)


def customer_sample_n(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return exact_n(customer_population(spark, data_dir), "customer_id", n, seed)


# ---------------------------------------------------------------- feature matrix and models

def prepare_segment_features(spark: SparkSession, data_dir: str):
    """Current customers with transactions to a standardized feature matrix.

    Steps: keep the segmentation columns; drop columns whose null share is not below
    0.4; fill medians and modes; ordinal-encode tier, price sensitivity and health
    score once; add the derived measures; one-hot the nominal columns (first level
    dropped); standardize every numeric feature. Keys are never features.
    Returns (matrix, feature names).
    """
    numeric = [c for g in ("value", "engagement", "risk") for c in SEGMENT_GROUPS[g]
               if c not in ("price_sensitivity",)]
    wanted = list(dict.fromkeys([*numeric, *ORDINAL_COLUMNS, *NOMINAL_COLUMNS]))
    cur = current(spark, data_dir, wanted)
    base = cur.join(transacting_customer_ids(spark, data_dir), "customer_id", "left_semi").select(
        "customer_id", *wanted)
    # Several fitting passes read these rows: compute them once.
    ensure_checkpoint_dir(spark)
    base = base.checkpoint(eager=True)
    shares = base.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in wanted]).first()
    kept = [c for c in wanted if shares[c] is not None and shares[c] < SEGMENT_NULL_THRESHOLD]
    num_kept = [c for c in numeric if c in kept]
    text_kept = [c for c in [*ORDINAL_COLUMNS, *NOMINAL_COLUMNS] if c in kept]
    base = base.select("customer_id", *kept)
    imp = enc.fit_imputer(base, numeric=num_kept, text=text_kept)
    filled = enc.tidy_text(imp.apply(base), [c for c in NOMINAL_COLUMNS if c in kept])
    measures = engagement_measures(filled)
    coded = filled.select("customer_id", *num_kept,
                          *[(tier_code(c) if c == "account_tier" else ordinal_code(c, LOW_MEDIUM_HIGH)).alias(code)
                            for c, code in ORDINAL_COLUMNS.items() if c in kept],
                          *[c for c in NOMINAL_COLUMNS if c in kept])
    nominal = [c for c in NOMINAL_COLUMNS if c in kept]
    # Tidying is slow, so it is done once for each spelling.
    spellings = enc.tidy_text(imp.apply(base.select(*nominal).distinct()), nominal) if nominal else None
    levels = enc.fit_levels(spellings, nominal) if nominal else enc.LevelIndex({})
    hot = levels.one_hot(coded)
    wide = hot.join(measures, "customer_id")
    dummies = list(levels.dummy_names().values())
    scale_cols = [c for c in wide.columns if c != "customer_id" and c not in dummies]
    filled_measures = wide.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                                   for c in scale_cols], *dummies)
    scaler = enc.fit_scaler(filled_measures, scale_cols)
    matrix = scaler.apply(filled_measures)
    return matrix, [*scale_cols, *dummies]


CLEANED_NUMBERS = [*SEGMENT_GROUPS["value"], *SEGMENT_GROUPS["engagement"], "support_tickets", "csat_score", "nps_score",
                   "renewal_probability", "renewal_risk_flag"]


def segment_table_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers with transactions: sparse columns emptied, gaps filled, and text as codes; written as a table."""
    texts = [*ORDINAL_COLUMNS, *NOMINAL_COLUMNS]
    wanted = [*CLEANED_NUMBERS, *texts]
    ensure_checkpoint_dir(spark)
    base = current(spark, data_dir, wanted).join(transacting_customer_ids(spark, data_dir), "customer_id", "left_semi") \
        .select("customer_id", *wanted).checkpoint()
    shares = base.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in wanted]).first()
    kept = {c for c in wanted if shares[c] is not None and shares[c] < SEGMENT_NULL_THRESHOLD}
    filled = enc.fit_imputer(base, [c for c in CLEANED_NUMBERS if c in kept], [c for c in texts if c in kept]).apply(base)
    coded = enc.fit_levels(filled, [c for c in NOMINAL_COLUMNS if c in kept]).label_encode(filled)
    codes = {"account_tier": tier_code("account_tier"), **{c: ordinal_code(c, LOW_MEDIUM_HIGH) for c in ("price_sensitivity", "health_score")}}
    columns = [(codes.get(c, F.col(c)) if c in kept else F.lit(None)).cast("double" if c in CLEANED_NUMBERS else "int").alias(c) for c in wanted]
    return spark.read.parquet(sinks.write_table(coded.select("customer_id", *columns), output_path(spark, "segments", "cleaned", out_dir=out_dir)))


def segment_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    matrix, _ = prepare_segment_features(spark, data_dir)
    path = output_path(spark, "segments", "feature_matrix", out_dir=out_dir)
    sinks.write_table(matrix, path)
    return spark.read.parquet(path)


def _sweep(spark: SparkSession, data_dir: str, ks=(2, 3, 4, 5, 6), seed: int = 42,
           out_dir: str | None = None):
    path = output_path(spark, "segments", "feature_matrix", out_dir=out_dir)
    matrix, feats = prepare_segment_features(spark, data_dir)
    sinks.write_table(matrix, path)
    vectors = cl.assemble(spark.read.parquet(path), feats).cache()
    rows, models = cl.kmeans_sweep(vectors, ks, seed, coords=feats)
    best = max(rows, key=lambda r: (r[2] if r[2] is not None else -2.0, -r[0]))[0]
    return vectors, rows, models, best


def choose_k_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    vectors, rows, _, best = _sweep(spark, data_dir, out_dir=out_dir)
    vectors.unpersist()
    return spark.createDataFrame([(k, inertia, sil, k == best) for k, inertia, sil in rows],
                                 "k int, inertia double, silhouette double, chosen boolean")


def segment_kmeans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sweep k, keep the best by silhouette, label every customer; clusters are numbered
    by ascending mean lifetime revenue so numbering does not depend on the solver."""
    vectors, rows, models, best = _sweep(spark, data_dir, out_dir=out_dir)
    sinks.write_table(spark.createDataFrame([(k, i, s, k == best) for k, i, s in rows],
                                            "k int, inertia double, silhouette double, chosen boolean"),
                      output_path(spark, "segments", "k_sweep", out_dir=out_dir), partitions=1)
    model = models[best]
    model.write().overwrite().save(output_path(spark, "segments", "kmeans_model", out_dir=out_dir))
    labelled = model.transform(vectors).select("customer_id", F.col("cluster").cast("int"),
                                               "lifetime_revenue_usd")
    labels = cl.relabel_by(labelled, "cluster", "lifetime_revenue_usd").select("customer_id", "cluster")
    path = output_path(spark, "segments", "cluster_labels", out_dir=out_dir)
    sinks.write_table(labels, path)
    vectors.unpersist()
    return spark.read.parquet(path)


def segment_hierarchy_ward(spark: SparkSession, data_dir: str, max_leaves: int = 200,
                           seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Ward merge table over the prepared features.

    K-means first reduces the customers to at most ``max_leaves`` weighted centres (fewer
    customers are their own centres); these are the leaves, numbered from 0, that Ward's
    agglomeration merges. Each customer's leaf is written to ``segments/hierarchy_leaves``,
    so that any merge can be traced back to its customers.
    """
    matrix, feats = prepare_segment_features(spark, data_dir)
    vectors = cl.assemble(matrix, feats).cache()
    path = output_path(spark, "segments", "hierarchy_leaves", out_dir=out_dir)
    schema = "step int, left_id int, right_id int, distance double, size double"
    if vectors.isEmpty():
        sinks.write_table(vectors.select("customer_id", F.lit(0).alias("leaf_id")), path)
        return spark.createDataFrame([], schema)
    model = KMeans(k=max_leaves, seed=seed, predictionCol="centre").fit(vectors)
    found = model.transform(vectors)
    sizes = {r.centre: r.n for r in found.groupBy("centre").agg(F.count("*").alias("n")).collect()}
    used = sorted(sizes)
    leaf = F.array_position(F.array(*map(F.lit, used)), F.col("centre")) - 1
    sinks.write_table(found.select("customer_id", leaf.cast("int").alias("leaf_id")), path)
    vectors.unpersist()
    centres = model.clusterCenters()
    merges = cl.ward_merges(np.array([centres[i] for i in used]), np.array([float(sizes[i]) for i in used]))
    return spark.createDataFrame(merges, schema)


def segment_hierarchy_groups(spark: SparkSession, data_dir: str, branches: int = 4, out_dir: str | None = None) -> DataFrame:
    """Each customer's leaf in the Ward hierarchy and its branch when the tree is cut into ``branches``.

    The merge table, whose leaf numbers the rows carry, is written to ``segments/hierarchy_merges``.
    """
    table = segment_hierarchy_ward(spark, data_dir, out_dir=out_dir)
    sinks.write_table(table, output_path(spark, "segments", "hierarchy_merges", out_dir=out_dir), partitions=1)
    merges = [tuple(r) for r in table.orderBy("step").collect()]
    leaves = spark.read.parquet(output_path(spark, "segments", "hierarchy_leaves", out_dir=out_dir))
    branch = F.array(*[F.lit(b) for b in cl.cut_tree(merges, len(merges) + 1, branches)])
    return leaves.select("customer_id", F.col("leaf_id").cast("int").alias("leaf"), branch[F.col("leaf_id")].cast("int").alias("branch"))


def segment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each fitted k-means segment: customers, revenue and its share, mean measures, and the validity
    indices of the whole clustering on the features it was fitted on."""
    labels = segment_kmeans(spark, data_dir, out_dir=out_dir)
    matrix = spark.read.parquet(output_path(spark, "segments", "feature_matrix", out_dir=out_dir))
    coords = [c for c in matrix.columns if c != "customer_id"]
    fitted = matrix.join(labels, "customer_id")
    spread = cl.davies_bouldin(fitted, coords, "cluster").first().davies_bouldin
    density = cl.calinski_harabasz(fitted, coords, "cluster").first().calinski_harabasz
    measures = segment_engagement_measures(spark, data_dir).select("customer_id", *REPORT_MEASURES)
    means = labels.join(measures, "customer_id", "left").join(current(spark, data_dir, REPORT_COLUMNS), "customer_id", "left") \
        .groupBy("cluster").agg(*[F.avg(c).alias(c) for c in (*REPORT_MEASURES, *REPORT_COLUMNS)])
    return group_revenue(labels, customer_total_revenue(spark, data_dir), "cluster").join(means, "cluster").select(
        "cluster", "customers", "revenue_usd", "revenue_share", *REPORT_MEASURES, *REPORT_COLUMNS,
        F.lit(spread).cast("double").alias("davies_bouldin"), F.lit(density).cast("double").alias("calinski_harabasz")).orderBy("cluster")


def segment_validity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well the fitted clusters separate, for each k of the sweep: inertia, silhouette,
    Davies-Bouldin (lower is better) and Calinski-Harabasz (higher is better)."""
    vectors, rows, models, best = _sweep(spark, data_dir, out_dir=out_dir)
    coords = [c for c in vectors.columns if c not in ("customer_id", "features")]
    out = []
    for k, inertia, silhouette in rows:
        labelled = models[k].transform(vectors)
        out.append((k, inertia, silhouette, cl.davies_bouldin(labelled, coords, "cluster").first().davies_bouldin,
                    cl.calinski_harabasz(labelled, coords, "cluster").first().calinski_harabasz, k == best))
    vectors.unpersist()
    return spark.createDataFrame(out, "k int, inertia double, silhouette double, davies_bouldin double, "
                                      "calinski_harabasz double, chosen boolean")


def group_revenue(members: DataFrame, totals: DataFrame, group: str) -> DataFrame:
    """Customers, revenue and share of all revenue per ``group`` of ``members``; a customer
    without revenue counts with 0."""
    per = members.join(totals.select("customer_id", "revenue_usd"), "customer_id", "left").groupBy(group).agg(
        F.count(F.lit(1)).alias("customers"), sum_or_zero("revenue_usd").alias("revenue_usd"))
    # One row per group: the total is a window over a handful of rows.
    total = F.sum("revenue_usd").over(Window.partitionBy())
    return per.withColumn("revenue_share", F.when(total != 0, F.col("revenue_usd") / total))


def revenue_by_account_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoiced revenue of current customers per account tier (spellings unified)."""
    tiers = current(spark, data_dir, ["account_tier"]).select("customer_id", tidy_title("account_tier").alias("account_tier"))
    return group_revenue(tiers, customer_total_revenue(spark, data_dir), "account_tier")


def segment_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each fitted k-means segment: customers, invoiced revenue and its share, mean measures."""
    labels = segment_kmeans(spark, data_dir, out_dir=out_dir)
    means = labels.join(current(spark, data_dir, PROFILE_COLUMNS), "customer_id").groupBy("cluster").agg(
        *[F.avg(c).alias(c) for c in PROFILE_COLUMNS])
    return group_revenue(labels, customer_total_revenue(spark, data_dir), "cluster").join(means, "cluster").orderBy("cluster")


def nominal_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers with each nominal column as the number of its level, in code point order."""
    cur = current(spark, data_dir, NOMINAL_COLUMNS).select("customer_id", *NOMINAL_COLUMNS)
    return enc.fit_levels(cur, NOMINAL_COLUMNS).label_encode(cur)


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


def _code_sql(c, levels):
    whens = " ".join(f"WHEN '{v}' THEN {i}" for i, v in enumerate(levels))
    return f"CASE lower(trim({c})) {whens} ELSE 0 END"


_TIER_SQL = _code_sql("account_tier", ("bronze", "silver", "gold", "platinum"))

SEGMENT_ORDINAL_ENCODING_SQL = "WITH " + _cur(list(ORDINAL_COLUMNS)) + f"""
SELECT customer_id, {_TIER_SQL} AS tier_code,
       {_code_sql("price_sensitivity", LOW_MEDIUM_HIGH)} AS price_sensitivity_code,
       {_code_sql("health_score", LOW_MEDIUM_HIGH)} AS health_score_code
FROM cur"""

CATEGORICAL_LEVEL_INDEX_SQL = "WITH " + _cur(NOMINAL_COLUMNS) + """,
long AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level FROM cur" for c in NOMINAL_COLUMNS) + """),
counts AS (SELECT column_name, level, count(*) AS customers FROM long WHERE level IS NOT NULL
           GROUP BY column_name, level)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS code,
       row_number() OVER (PARTITION BY column_name ORDER BY level) = 1 AS dropped, customers
FROM counts"""

SEGMENT_ENGAGEMENT_MEASURES_SQL = "WITH " + _cur(MEASURE_INPUTS) + """,
z AS (SELECT customer_id, """ + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), 0) AS {c}" for c in MEASURE_INPUTS if c != "price_sensitivity") + \
    ", " + _code_sql("price_sensitivity", LOW_MEDIUM_HIGH) + """ AS price_code FROM cur),
m AS (
  SELECT customer_id,
    CASE WHEN monthly_active_users <> 0 THEN daily_active_users / monthly_active_users END AS engagement_ratio,
    CASE WHEN monthly_active_users <> 0 THEN 30 * sessions_per_user_day / monthly_active_users END AS sessions_per_month,
    feature_adoption_pct,
    CASE WHEN monthly_active_users <> 0 THEN lifetime_revenue_usd / monthly_active_users END AS revenue_per_user,
    CASE WHEN lifetime_revenue_usd <> 0 THEN add_on_revenue_usd / lifetime_revenue_usd END AS addon_revenue_ratio,
    1 - renewal_probability + renewal_risk_flag AS renewal_risk_score, price_code,
    CASE WHEN monthly_active_users <> 0 THEN support_tickets / monthly_active_users END AS ticket_rate,
    csat_score, nps_score
  FROM z)
SELECT customer_id, engagement_ratio, sessions_per_month,
       0.4 * engagement_ratio + 0.3 * sessions_per_month + 0.3 * feature_adoption_pct AS engagement_score,
       revenue_per_user, addon_revenue_ratio,
       coalesce(revenue_per_user, 0) + coalesce(addon_revenue_ratio, 0) AS revenue_level,
       renewal_risk_score, renewal_risk_score + price_code AS churn_risk_score, ticket_rate,
       coalesce(ticket_rate, 0) + csat_score + nps_score AS support_dependency
FROM m"""

SEGMENT_FEATURE_SCALING_SQL = "WITH " + _cur(SCALED_COLUMNS) + """,
st AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in SCALED_COLUMNS) + """ FROM cur)
SELECT customer_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in SCALED_COLUMNS) + """
FROM cur, st"""

CLUSTER_PROFILE_SQL = "WITH " + _cur(["account_tier", *PROFILE_COLUMNS]) + f"""
SELECT {_TIER_SQL} AS cluster, count(*) AS customers, """ + ", ".join(
    f"avg({c}) AS {c}" for c in PROFILE_COLUMNS) + """
FROM cur GROUP BY 1 ORDER BY 1"""

_POINTS_SQL = "WITH " + _cur([*POINT_COORDS, "account_tier"]) + """,
p0 AS (SELECT customer_id, """ + ", ".join(POINT_COORDS) + f""", {_TIER_SQL} AS cluster FROM cur
       WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in POINT_COORDS) + """),
st AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in POINT_COORDS) + """ FROM p0),
pts AS (SELECT customer_id, cluster, """ + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in POINT_COORDS) + """
        FROM p0, st)"""

CLUSTER_CALINSKI_HARABASZ_SQL = _POINTS_SQL + """,
g AS (SELECT """ + ", ".join(f"avg({c}) AS g_{c}" for c in POINT_COORDS) + """ FROM pts),
per AS (SELECT cluster, count(*) AS n, """ + ", ".join(f"avg({c}) AS m_{c}" for c in POINT_COORDS) + """
        FROM pts GROUP BY cluster),
bw AS (
  SELECT (SELECT count(*) FROM pts) AS n, (SELECT count(*) FROM per) AS k,
         (SELECT sum(n * (""" + " + ".join(f"power(m_{c} - g_{c}, 2)" for c in POINT_COORDS) + """)) FROM per, g) AS b,
         (SELECT sum(""" + " + ".join(f"power(p.{c} - per.m_{c}, 2)" for c in POINT_COORDS) + """)
          FROM pts p JOIN per USING (cluster)) AS w)
SELECT n AS points, CAST(k AS INTEGER) AS clusters,
       CASE WHEN k < 2 OR n <= k THEN NULL WHEN w = 0 THEN 1.0 ELSE (b / (k - 1)) / (w / (n - k)) END
         AS calinski_harabasz
FROM bw"""

CLUSTER_DAVIES_BOULDIN_SQL = _POINTS_SQL + """,
cen AS (SELECT cluster, """ + ", ".join(f"avg({c}) AS m_{c}" for c in POINT_COORDS) + """ FROM pts GROUP BY cluster),
sp AS (SELECT p.cluster, avg(sqrt(""" + " + ".join(f"power(p.{c} - cen.m_{c}, 2)" for c in POINT_COORDS) + """)) AS s
       FROM pts p JOIN cen USING (cluster) GROUP BY p.cluster),
cs AS (SELECT * FROM cen JOIN sp USING (cluster)),
r AS (SELECT a.cluster, max(CASE WHEN d = 0 THEN 0.0 ELSE (a.s + b.s) / d END) AS r
      FROM cs a JOIN cs b ON a.cluster <> b.cluster,
      LATERAL (SELECT sqrt(""" + " + ".join(f"power(a.m_{c} - b.m_{c}, 2)" for c in POINT_COORDS) + """) AS d)
      GROUP BY a.cluster)
SELECT CAST((SELECT count(*) FROM cen) AS INTEGER) AS clusters,
       CASE WHEN (SELECT count(*) FROM cen) >= 2 THEN (SELECT avg(r) FROM r) END AS davies_bouldin"""

CLUSTER_SILHOUETTE_SQL = _POINTS_SQL + """,
d AS (SELECT a.customer_id, a.cluster AS own, b.cluster AS other,
             avg(sqrt(""" + " + ".join(f"power(a.{c} - b.{c}, 2)" for c in POINT_COORDS) + """)) AS md
      FROM pts a JOIN pts b ON a.customer_id <> b.customer_id GROUP BY 1, 2, 3),
sz AS (SELECT cluster, count(*) AS n FROM pts GROUP BY cluster),
s AS (SELECT p.customer_id,
             CASE WHEN sz.n <= 1 THEN 0.0 ELSE
               (min(d.md) FILTER (WHERE d.other <> p.cluster) - max(d.md) FILTER (WHERE d.other = p.cluster)) /
               greatest(min(d.md) FILTER (WHERE d.other <> p.cluster), max(d.md) FILTER (WHERE d.other = p.cluster))
             END AS s
      FROM pts p JOIN sz ON sz.cluster = p.cluster LEFT JOIN d ON d.customer_id = p.customer_id
      GROUP BY p.customer_id, p.cluster, sz.n)
SELECT (SELECT count(*) FROM pts) AS points, CAST((SELECT count(*) FROM sz) AS INTEGER) AS clusters,
       avg(s) AS silhouette FROM s"""

NOMINAL_LABEL_CODES_SQL = "WITH " + _cur(NOMINAL_COLUMNS) + """
SELECT customer_id, """ + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY {c} NULLS LAST) - 1 AS INTEGER) END AS {c}"
    for c in NOMINAL_COLUMNS) + """
FROM cur"""

REVENUE_BY_ACCOUNT_TIER_SQL = "WITH " + _cur(["account_tier"]) + """,
totals AS (""" + CUSTOMER_TOTAL_REVENUE_SQL + """),
per AS (SELECT upper(left(trim(account_tier), 1)) || lower(substr(trim(account_tier), 2)) AS account_tier,
               count(*) AS customers, coalesce(sum(revenue_usd), 0) AS revenue_usd
        FROM cur LEFT JOIN totals USING (customer_id) GROUP BY 1)
SELECT account_tier, customers, revenue_usd, revenue_usd / sum(revenue_usd) OVER () AS revenue_share FROM per"""


def _cleaned_sql(c: str) -> str:
    """A column of the cleaned table, filled and coded, or null where it is sparse."""
    sparse = f"(SELECT count({c}) <= 0.6 * count(*) FROM s)"
    if c in CLEANED_NUMBERS:
        return f"CASE WHEN NOT {sparse} THEN coalesce({c}, (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM s)) END AS {c}"
    mode = f"coalesce({c}, (SELECT {c} FROM s WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))"
    levels = {"account_tier": ("bronze", "silver", "gold", "platinum")}.get(c, LOW_MEDIUM_HIGH)
    code = _code_sql(mode, levels) if c in ORDINAL_COLUMNS else f"(SELECT count(DISTINCT {c}) FROM s b WHERE b.{c} < {mode.replace('(' + c, '(s.' + c, 1)})"
    return f"CASE WHEN NOT {sparse} THEN CAST({code} AS INTEGER) END AS {c}"


_CLEANED = [*CLEANED_NUMBERS, *ORDINAL_COLUMNS, *NOMINAL_COLUMNS]
SEGMENT_TABLE_CLEANING_SQL = "WITH " + _cur(_CLEANED) + """,
s AS (SELECT * FROM cur WHERE customer_id IN (SELECT customer_id FROM fact_transactions))
SELECT customer_id, """ + ",\n  ".join(map(_cleaned_sql, _CLEANED)) + " FROM s"
