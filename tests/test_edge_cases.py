from pyspark.sql import functions as F

from crmscope.operators import encoding as enc
from crmscope.operators.profiling import skewness_stats
from crmscope.plans.churn import adoption_level
from crmscope.plans.revenue import customer_quarter_from_lines


def test_bias_corrected_skewness(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,)], "x double")
    r = skewness_stats(df, ["x"]).first()
    assert abs(r.skewness - 2.232396) < 1e-6
    const = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    assert skewness_stats(const, ["x"]).first().skewness == 0.0
    short = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert skewness_stats(short, ["x"]).first().skewness is None


def test_adoption_bands_close_on_the_right(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 0.1, 25.0, 25.1, 100.0, 101.0, None)],
                               "feature_adoption_pct double")
    got = [r[0] for r in df.select(adoption_level()).collect()]
    assert got == [None, "Low", "Low", "Medium", "Very High", None, None]


def test_mode_fill_takes_smallest_tied_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "t string")
    imp = enc.fit_imputer(df, text=["t"])
    assert imp.modes["t"] == "a"
    empty = spark.createDataFrame([(None,)], "t string")
    assert enc.fit_imputer(empty, text=["t"]).modes["t"] == "Unknown"


def test_group_sum_of_nulls_is_zero_and_null_keys_kept_apart(spark):
    rows = [(1, "Q1-2023", 1.0), (1, "Q1-2023", None), (1, "Q1-2023", 3.0), (1, "Q1-2023", 5.0),
            (2, "Q1-2023", None)]
    df = spark.createDataFrame(rows, "customer_id long, fiscal_quarter string, net_revenue_usd double")
    got = {r.customer_id: (r.revenue_usd, r.lines) for r in customer_quarter_from_lines(df).collect()}
    assert got == {1: (9.0, 4), 2: (0.0, 1)}


def test_scaler_constant_column_maps_to_zero(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0), (None, 6.0)], "a double, b double")
    sc = enc.fit_scaler(df, ["a", "b"])
    out = sc.apply(df).collect()
    assert [r.a for r in out] == [0.0, 0.0, None]
    assert abs(out[0].b + 1.224744871391589) < 1e-12


def test_calendar_fields_are_utc_in_any_session_zone(spark, sf001):
    from crmscope.plans.engagement import engagement_frequency_features
    from crmscope.plans.transactions import transaction_feature_frame
    from crmscope.sources.tables import customers, transactions

    def run():
        tx = transactions(spark, sf001, ["transaction_id", "customer_id", "transaction_date",
                                         "transaction_amount_local", "fx_rate_to_usd", "discount_pct",
                                         "ingested_at"])
        cust = customers(spark, sf001, ["customer_id", "customer_since"])
        a = sorted((r.transaction_id, r.year, r.quarter, r.month)
                   for r in transaction_feature_frame(tx, cust).collect())
        b = sorted((r.customer_id, r.active_days_90d) for r in engagement_frequency_features(spark, sf001).collect())
        return a, b

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_quantiles_of_columns_are_exact_where_the_sample_misleads(spark, monkeypatch):
    from crmscope.operators import ordering
    n = F.col("id")
    rows = spark.range(20_000).select((n * n % 7919).cast("double").alias("a"), F.when(n % 3 == 0, n % 2).alias("b"), F.lit(None).alias("c"))
    probs, p = (0.0, 0.25, 0.5, 1.0), rows.toPandas()
    for sampled in (100_000, 5_000, 1):
        monkeypatch.setattr(ordering, "ROWS_FOR_BRACKETS", sampled)
        got = ordering.column_quantiles(rows, {c: F.col(c) for c in "abc"}, probs)
        assert got == {c: p[c].dropna().quantile(list(probs)).tolist() for c in "ab"}
