from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from crmscope.plans import segmentation as sg
from crmscope.plans.revenue import CUSTOMER_TOTAL_REVENUE_SQL
from tests.oracle import assert_same, run_sql

CASES = [
    (sg.segment_ordinal_encoding, sg.SEGMENT_ORDINAL_ENCODING_SQL),
    (sg.categorical_level_index, sg.CATEGORICAL_LEVEL_INDEX_SQL),
    (sg.segment_engagement_measures, sg.SEGMENT_ENGAGEMENT_MEASURES_SQL),
    (sg.segment_feature_scaling, sg.SEGMENT_FEATURE_SCALING_SQL),
    (sg.cluster_profile, sg.CLUSTER_PROFILE_SQL),
    (sg.cluster_calinski_harabasz, sg.CLUSTER_CALINSKI_HARABASZ_SQL),
    (sg.cluster_davies_bouldin, sg.CLUSTER_DAVIES_BOULDIN_SQL),
    (sg.nominal_label_codes, sg.NOMINAL_LABEL_CODES_SQL),
    (sg.segment_table_cleaning, sg.SEGMENT_TABLE_CLEANING_SQL),
    (sg.revenue_by_account_tier, sg.REVENUE_BY_ACCOUNT_TIER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, fn, sql, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), d, sql)


def test_silhouette_exact_when_clusters_fit_sample(spark, sf01):
    got = sg.cluster_silhouette(spark, sf01).first()
    want = run_sql(sf01, sg.CLUSTER_SILHOUETTE_SQL).iloc[0]
    assert got.points == want.points and got.clusters == want.clusters
    assert abs(got.silhouette - want.silhouette) < 1e-9


def test_silhouette_sampled_within_tolerance(spark, sf01):
    full = sg.cluster_silhouette(spark, sf01).first().silhouette
    approx = sg.cluster_silhouette(spark, sf01, reference_size=60).first().silhouette
    assert abs(full - approx) < 0.02


def test_samples_exact_size_and_stable(spark, sf01):
    pop = sg.customer_population(spark, sf01).count()
    a = sg.customer_sample_fraction(spark, sf01)
    ids = sorted(r.customer_id for r in a.collect())
    assert len(ids) == round(0.2 * pop) and len(set(ids)) == len(ids)
    assert ids == sorted(r.customer_id for r in sg.customer_sample_fraction(spark, sf01).collect())
    other = sorted(r.customer_id for r in sg.customer_sample_fraction(spark, sf01, seed=7).collect())
    assert other != ids
    n = sg.customer_sample_n(spark, sf01, n=50)
    assert n.count() == 50 and n.distinct().count() == 50
    assert sg.customer_sample_n(spark, sf01, n=10**6).count() == pop


def test_kmeans_labels_nearest_centre(spark, sf01, tmp_path):
    labels = sg.segment_kmeans(spark, sf01, out_dir=str(tmp_path))
    sweep = spark.read.parquet(str(tmp_path / "segments" / "k_sweep")).collect()
    chosen = [r.k for r in sweep if r.chosen]
    assert len(chosen) == 1
    k = labels.select("cluster").distinct().count()
    assert k == chosen[0]
    n = labels.count()
    assert n == labels.select("customer_id").distinct().count()
    # each cluster is exactly the customers nearest to one centre of the stored model
    matrix = spark.read.parquet(str(tmp_path / "segments" / "feature_matrix")).toPandas().sort_values("customer_id")
    centres = np.array(KMeansModel.load(str(tmp_path / "segments" / "kmeans_model")).clusterCenters())
    x = matrix.drop(columns="customer_id").to_numpy(float)
    nearest = np.linalg.norm(x[:, None] - centres[None], axis=2).argmin(axis=1)
    found = labels.toPandas().sort_values("customer_id").cluster.to_numpy()
    assert len(found) == len(nearest) and len(set(zip(found, nearest))) == k


def test_feature_matrix_is_standardized(spark, sf01, tmp_path):
    m = sg.segment_feature_matrix(spark, sf01, out_dir=str(tmp_path)).toPandas()
    want = run_sql(sf01, """SELECT count(DISTINCT customer_id) AS n FROM fact_customers
                            WHERE customer_id IN (SELECT customer_id FROM fact_transactions)""").n[0]
    assert m.customer_id.is_unique and len(m) == want
    x = m.drop(columns="customer_id")
    assert not x.isna().any().any()
    scaled = [c for c in x.columns if not set(x[c].unique()) <= {0, 1}]
    assert len(scaled) > 10
    assert np.allclose(x[scaled].mean(), 0, atol=1e-9) and np.allclose(x[scaled].std(ddof=0), 1, atol=1e-9)


def test_sweep_chooses_the_best_silhouette_and_reports_validity(spark, sf001, tmp_path):
    rows = sg.choose_k_sweep(spark, sf001, out_dir=str(tmp_path)).collect()
    assert [r.k for r in rows] == [2, 3, 4, 5, 6]
    assert [r.k for r in rows if r.chosen] == [max(rows, key=lambda r: (r.silhouette, -r.k)).k]
    validity = sg.segment_validity(spark, sf001, out_dir=str(tmp_path)).collect()
    assert [(r.k, r.chosen) for r in validity] == [(r.k, r.chosen) for r in rows]
    assert all(r.davies_bouldin > 0 and r.calinski_harabasz > 0 for r in validity)


def test_hierarchy_leads_back_to_customers(spark, sf01, tmp_path):
    merges = sg.segment_hierarchy_ward(spark, sf01, max_leaves=30, out_dir=str(tmp_path)).collect()
    leaves = spark.read.parquet(str(tmp_path / "segments" / "hierarchy_leaves")).toPandas()
    sizes = leaves.groupby("leaf_id").size().to_dict()
    n = len(sizes)
    assert leaves.customer_id.is_unique and sorted(sizes) == list(range(n)) and len(merges) == n - 1
    for r in merges:
        sizes[n + r.step - 1] = sizes.pop(r.left_id) + sizes.pop(r.right_id)
        assert sizes[n + r.step - 1] == r.size
    assert list(sizes.values()) == [len(leaves)]


def test_segment_profile_covers_all_customers(spark, sf001, tmp_path):
    from crmscope.plans.revenue import customer_total_revenue
    rows = sg.segment_profile(spark, sf001, out_dir=str(tmp_path)).toPandas()
    members = spark.read.parquet(str(tmp_path / "segments" / "cluster_labels"))
    assert rows.customers.sum() == members.count()
    revenue = customer_total_revenue(spark, sf001).join(members, "customer_id").toPandas().groupby("cluster").revenue_usd.sum()
    assert np.allclose(rows.set_index("cluster").revenue_usd, revenue) and abs(rows.revenue_share.sum() - 1) < 1e-9
    assert rows.lifetime_revenue_usd.is_monotonic_increasing


def test_hierarchy_groups_follow_the_merge_table(spark, sf001, tmp_path):
    rows = sg.segment_hierarchy_groups(spark, sf001, out_dir=str(tmp_path)).collect()
    merges = spark.read.parquet(str(tmp_path / "segments/hierarchy_merges")).orderBy("step").collect()
    n = len(merges) + 1
    below = {i: {i} for i in range(n)}
    sizes = Counter(r.leaf for r in rows)
    for m in merges:
        below[n + m.step - 1] = below[m.left_id] | below[m.right_id]
        assert m.size == sum(sizes[leaf] for leaf in below[n + m.step - 1])
    assert set(sizes) == set(range(n)) and len({r.customer_id for r in rows}) == len(rows)
    assert {r.branch for r in rows} == set(range(4))
    last = merges[-3:]
    undone = {n + m.step - 1 for m in last}
    parts = [below[x] for m in last for x in (m.left_id, m.right_id) if x not in undone]
    assert sorted(map(sorted, parts)) == sorted(sorted({r.leaf for r in rows if r.branch == b}) for b in range(4))


def test_segment_report(spark, sf01, tmp_path):
    rows = sg.segment_report(spark, sf01, out_dir=str(tmp_path)).collect()
    expected = run_sql(sf01, SEGMENT_TOTALS_SQL)
    assert 2 <= len(rows) <= 6 and len({r.davies_bouldin for r in rows}) == 1
    assert sum(r.customers for r in rows) == expected.customers[0]
    assert sum(r.revenue_usd for r in rows) == pytest.approx(expected.revenue_usd[0])
    assert sum(r.revenue_share for r in rows) == pytest.approx(1.0)


SEGMENT_TOTALS_SQL = "WITH totals AS (" + CUSTOMER_TOTAL_REVENUE_SQL + """),
members AS (SELECT DISTINCT customer_id FROM fact_customers WHERE customer_id IN (SELECT customer_id FROM fact_transactions))
SELECT count(*) AS customers, sum(revenue_usd) AS revenue_usd FROM members LEFT JOIN totals USING (customer_id)"""
