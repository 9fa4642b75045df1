import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crmscope.operators.ordering import ordered_scan, sequence_numbers
from crmscope.plans import transactions as tr
from tests.oracle import assert_same

CASES = [
    (tr.transaction_sequential_ids, tr.TRANSACTION_SEQUENTIAL_IDS_SQL),
    (tr.transaction_features, tr.TRANSACTION_FEATURES_SQL),
    (tr.customer_quarter_lag_features, tr.CUSTOMER_QUARTER_LAG_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, fn, sql, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), d, sql)


def _same(a, b):
    a = None if a is None or a != a else a
    b = None if b is None or b != b else b
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


@pytest.mark.parametrize("parts", [1, 7])
def test_ordered_scan_matches_brute_force(spark, parts):
    random.seed(parts)
    rows, tid = [], 0
    # one key holds most rows so it spans partitions; some values are null
    for k in [1] * 300 + [2] * 5 + [3] + list(range(4, 40)):
        tid += 1
        v = None if random.random() < 0.2 else float(random.randint(-5, 20))
        rows.append((k, random.choice([None, *range(30)]), tid, v))
    df = spark.createDataFrame(rows, "k long, d long, t long, v double").repartition(parts)
    got = ordered_scan(df, "k", [F.col("d").asc_nulls_last(), F.col("t")], "v").toPandas().set_index("t")
    p = pd.DataFrame(rows, columns=["k", "d", "t", "v"])
    p["dn"] = p.d.isna()
    p = p.sort_values(["k", "dn", "d", "t"])
    for _, g in p.groupby("k"):
        vals, s, c = list(g.v), None, 0
        for i, t in enumerate(g.t):
            v = vals[i]
            if v == v and v is not None:
                s, c = (s or 0) + v, c + 1
            r = got.loc[t]
            assert _same(r._prev1, vals[i - 1] if i >= 1 else None)
            assert _same(r._prev2, vals[i - 2] if i >= 2 else None)
            assert _same(r._run_sum, s) and r._run_cnt == c and r._row == i + 1


def test_sequence_numbers_independent_of_partitioning(spark):
    rows = [(i, (i * 7) % 13 if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "t long, d long")
    order = [F.col("d").asc_nulls_last(), F.col("t")]
    a = {r.t: r.seq_id for r in sequence_numbers(df.repartition(1), order, start=5).collect()}
    b = {r.t: r.seq_id for r in sequence_numbers(df.repartition(9), order, start=5).collect()}
    assert a == b and sorted(a.values()) == list(range(6, 206))


def test_tenure_truncates_toward_zero(spark):
    from datetime import datetime
    df = spark.createDataFrame([(datetime(2024, 1, 1), datetime(2024, 2, 15)),
                                (datetime(2024, 2, 15), datetime(2024, 1, 1)),
                                (datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 13))], "a timestamp, b timestamp")
    got = [r[0] for r in df.select(tr.tenure_months(F.col("a"), F.col("b"))).collect()]
    assert got == [-1, 1, 0]


def test_exact_quantiles_match_numpy_with_heavy_ties(spark):
    import numpy as np
    from crmscope.operators.ordering import exact_quantiles
    rng = np.random.default_rng(5)
    rows = [("a", 0.0)] * 300 + [("a", float(v)) for v in rng.normal(size=50)] + \
        [("b", float(v)) for v in rng.integers(0, 5, 41)] + [("c", 7.0)] + [(None, 1.0), (None, 3.0)] + [("d", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.n, r.q0, r.q1, r.q2) for r in exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75)).collect()}
    for g in ("a", "b", "c", None):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.quantile(vals, [0.25, 0.5, 0.75])
        assert got[g][0] == len(vals)
        assert np.allclose(got[g][1:], want, atol=1e-12)
    assert "d" not in got


def test_exact_quantiles_equal_percentile_aggregate(spark):
    from pyspark.sql import functions as F
    from crmscope.operators.ordering import exact_quantiles
    rows = [(i % 3, float((i * 37) % 101)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, v double")
    a = sorted(tuple(r) for r in exact_quantiles(df, "g", "v", (0.1, 0.5, 0.9)).collect())
    b = sorted((r.g, r.n, *r.q) for r in df.groupBy("g").agg(
        F.count("v").alias("n"), F.percentile("v", F.array(*map(F.lit, (0.1, 0.5, 0.9)))).alias("q")).collect())
    assert len(a) == 3 and all(x[:2] == y[:2] and all(abs(p - q) < 1e-12 for p, q in zip(x[2:], y[2:]))
                               for x, y in zip(a, b))


def test_exact_quantiles_of_large_groups(spark):
    """Groups that are larger than a sketch, with many ties around the wanted places."""
    import numpy as np
    from pyspark.sql import functions as F
    from crmscope.operators.ordering import exact_quantiles
    df = spark.range(0, 90_000, 1, 7).select(
        (F.col("id") % 3).alias("g"), F.when(F.col("id") % 3 == 0, F.floor(F.rand(3) * 5)).otherwise(F.randn(4)).cast("double").alias("v"))
    data = df.toPandas()
    probs = (0.0, 0.001, 0.25, 0.5, 0.75, 1.0)
    for r in exact_quantiles(df, "g", "v", probs).collect():
        values = data.v[data.g == r.g]
        assert r.n == len(values) == 30_000 and np.allclose(r[2:], np.quantile(values, probs), atol=1e-12)
