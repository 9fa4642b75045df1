import pytest
from pyspark.sql import functions as F

from crmscope.plans import churn as ch
from crmscope.plans import customers as cu
from tests.oracle import assert_same

CASES = [
    (ch.churn_rule_label, ch.CHURN_RULE_LABEL_SQL),
    (ch.churn_engagement_features, ch.CHURN_ENGAGEMENT_FEATURES_SQL),
    (ch.churn_class_balance, ch.CHURN_CLASS_BALANCE_SQL),
    (ch.churn_rule_classification_metrics, ch.CHURN_RULE_CLASSIFICATION_METRICS_SQL),
    (ch.churn_score_roc_auc, ch.CHURN_SCORE_ROC_AUC_SQL),
    (ch.churn_pair_density_by_class, ch.CHURN_PAIR_DENSITY_BY_CLASS_SQL),
    (ch.churn_table_cleaning, ch.CHURN_TABLE_CLEANING_SQL),
    (cu.category_text_cleaning, cu.CATEGORY_TEXT_CLEANING_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, fn, sql, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), d, sql)


def test_stratified_split_sizes(spark, sf01):
    s = ch.churn_stratified_split(spark, sf01)
    per = {(r.churn, r.split): r.n for r in s.groupBy("churn", "split").agg(F.count("*").alias("n")).collect()}
    for c in (0, 1):
        n = per.get((c, "train"), 0) + per.get((c, "test"), 0)
        assert per.get((c, "test"), 0) == int(0.2 * n + 0.5)
    again = {r.customer_id: r.split for r in ch.churn_stratified_split(spark, sf01).collect()}
    assert again == {r.customer_id: r.split for r in s.collect()}
    assert s.count() == s.select("customer_id").distinct().count()


def test_skew_and_caps_fit_once(spark, sf01, tmp_path):
    out = ch.churn_skew_and_caps(spark, sf01, out_dir=str(tmp_path))
    cleaned = spark.read.parquet(str(tmp_path / "churn" / "cleaned"))
    params = {r.feature: r for r in spark.read.parquet(str(tmp_path / "churn" / "skew_caps")).collect()}
    assert out.count() == cleaned.count()
    for f, p in params.items():
        if p.low is not None:
            mn, mx = out.agg(F.min(f), F.max(f)).first()
            assert mn >= p.low - 1e-9 and mx <= p.high + 1e-9
        if p.skewness is not None and p.skewness > 1:
            assert p.transform in ("log1p", "none")


def test_skewed_values_are_logged_and_capped(spark):
    import numpy as np
    from crmscope.operators.encoding import fit_skew_caps
    # made-up values for the test: one long tail, one without skew
    rows = [(float(2 ** (i % 8)), float(i % 8)) for i in range(80)] + [(1e9, 3.0)]
    df = spark.createDataFrame(rows, "long_tail double, even double")
    out = fit_skew_caps(df, ["long_tail", "even"]).apply(df).toPandas()
    logged = np.log1p(np.array([r[0] for r in rows]))
    low, high = np.quantile(logged, [0.25, 0.75])
    reach = 1.5 * (high - low)
    assert np.allclose(np.sort(out.long_tail), np.sort(np.clip(logged, low - reach, high + reach)))
    assert out.long_tail.max() < logged.max()
    assert sorted(out.even) == sorted(r[1] for r in rows)
