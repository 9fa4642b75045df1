import math

import pytest

from crmscope.plans import customer360 as c360
from crmscope.plans import distribution as ds
from tests.oracle import assert_same, run_sql

CASES = [
    (ds.revenue_histogram, ds.REVENUE_HISTOGRAM_SQL, True),
    (ds.revenue_kernel_density, ds.REVENUE_KERNEL_DENSITY_SQL, True),
    (ds.quarterly_revenue_box_stats, ds.QUARTERLY_REVENUE_BOX_STATS_SQL, False),
    (c360.customer_360, c360.CUSTOMER_360_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, fn, sql, ordered, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), d, sql, ordered=ordered)


def test_approx_distinct_within_bound(spark, sf01):
    exact = run_sql(sf01, """SELECT fiscal_quarter, count(DISTINCT customer_id) AS c, count(*) AS n
        FROM fact_transactions WHERE customer_id IS NOT NULL AND fiscal_quarter IS NOT NULL GROUP BY 1""")
    want = {r.fiscal_quarter: (r.c, r.n) for r in exact.itertuples()}
    got = ds.approx_distinct_customers_per_quarter(spark, sf01).collect()
    assert len(got) == len(want)
    for r in got:
        c, n = want[r.fiscal_quarter]
        assert r.rows == n and abs(r.approx_customers - c) <= 0.05 * c


def test_approx_quantiles_rank_error(spark, sf01):
    from crmscope.plans import revenue as rv
    vals = run_sql(sf01, "WITH l AS (" + rv.CLEAN_LINES_SQL + ") SELECT fiscal_quarter, net_revenue_usd AS v "
                   "FROM l WHERE net_revenue_usd IS NOT NULL")
    groups = {k: sorted(g.v) for k, g in vals.groupby("fiscal_quarter")}
    for r in ds.approx_revenue_quantiles(spark, sf01).collect():
        v = groups[r.fiscal_quarter]
        n = len(v)
        assert r.n == n
        for p, q in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_histogram_constant_column(spark):
    from crmscope.operators.profiling import histogram
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = histogram(df, "v", 2).collect()
    assert [(r.lower, r.upper, r["count"]) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    df2 = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (4.0,)], "v double")
    assert [r["count"] for r in histogram(df2, "v", 2).collect()] == [2, 2]
