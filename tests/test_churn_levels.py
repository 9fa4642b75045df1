import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from crmscope.operators.encoding import level_table, one_hot_vectors
from crmscope.plans.churn_levels import REFERENCES, TEXTS, churn_level_effects, level_effects
from tests.oracle import run_sql

CHURN_BY_LEVEL_SQL = "\nUNION ALL ".join(f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS customers, sum(churn) AS churned
FROM c WHERE {c} IS NOT NULL GROUP BY ALL""" for c in REFERENCES)
CURRENT_SQL = "SELECT " + ", ".join(f"max({c}) AS {c}" for c in (*REFERENCES, "churn")) + """ FROM (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS r FROM fact_customers WHERE customer_id IS NOT NULL)
WHERE r = 1 GROUP BY customer_id HAVING max(churn) IS NOT NULL"""


def test_vectors_equal_plain_dummies(spark):
    rows = [("b", 3, "x"), ("a", 1, "x"), (None, 2, "x"), ("c", 3, None), ("b", None, "x"), ("b", 3, "x")]
    df = spark.createDataFrame(rows, "t string, n int, same string")
    out, positions = one_hot_vectors(df, level_table(df, df.columns), df.columns)
    got = sorted(str((r.t, r.n, r.same, r.v)) for r in out.select(*df.columns, vector_to_array("features").alias("v")).collect())
    want = sorted(str((t, n, s, [float(t == "b"), float(t == "c"), float(n == 2), float(n == 3)])) for t, n, s in rows)
    assert got == want
    assert {(r.column_name, r.level): r.position for r in positions.collect()} == {
        ("t", "a"): None, ("t", "b"): 0, ("t", "c"): 1, ("n", "1"): None, ("n", "2"): 2, ("n", "3"): 3, ("same", "x"): None}


def test_a_hundred_thousand_levels(spark):
    df = spark.range(100_000).select(F.format_string("%06d", "id").alias("account"))
    out, _ = one_hot_vectors(df, level_table(df, ["account"]), ["account"])
    some = {r.account: r.features for r in out.where(F.col("account").isin("000000", "000001", "099999")).collect()}
    assert {v.size for v in some.values()} == {99_999}
    assert {k: list(v.indices) for k, v in some.items()} == {"000000": [], "000001": [0], "099999": [99_998]}


def test_effect_belongs_to_the_level_that_causes_it(spark):
    # made-up customers: only the plan matters, but region r2 has mostly bad plans
    rows = [(plan, region, int(i % 10 < (8 if plan == "bad" else 2)))
            for plan, region, n in (("bad", "r1", 100), ("good", "r1", 900), ("bad", "r2", 900), ("good", "r2", 100)) for i in range(n)]
    df = spark.createDataFrame(rows, "plan string, region string, churn int")
    got = {r.level: r for r in level_effects(df, ["plan", "region"], "churn", penalty=0.0).collect()}
    assert got["r2"].churn_rate > 0.7 and abs(got["r2"].effect) < 0.01
    assert got["bad"].effect == 0 and abs(got["good"].effect - 2 * math.log(0.2 / 0.8)) < 0.01


def test_no_model_without_both_labels(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", None)], "plan string, churn int")
    assert sorted(tuple(r) for r in level_effects(df, ["plan"], "churn").collect()) == [("plan", "a", 1, 1, 1.0, None), ("plan", "b", 1, 1, 1.0, None)]
    assert level_effects(df.limit(0), ["plan"], "churn").count() == 0


def test_counts_of_current_customers(spark, sf01):
    got = {(r.column_name, r.level): (r.customers, r.churned) for r in churn_level_effects(spark, sf01).collect()}
    want = run_sql(sf01, f"WITH c AS ({CURRENT_SQL}) {CHURN_BY_LEVEL_SQL}")
    assert {k: v for k, v in got.items() if k[0] in REFERENCES} == {(r.column_name, r.level): (r.customers, r.churned) for r in want.itertuples()}
    assert {c for c, _ in got} <= {*REFERENCES, *TEXTS}
