import math

import pytest

from crmscope.plans.drift import NUMBERS, TEXTS, churn_drift_report, population_drift
from crmscope.plans.exports import churn_extract_assembly
from tests.oracle import run_sql

TRAINING_SQL = "SELECT " + ", ".join(f"max({c}) AS {c}" for c in (*NUMBERS, *TEXTS, "churn")) + """ FROM (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS r FROM fact_customers WHERE customer_id IS NOT NULL)
WHERE r = 1 GROUP BY customer_id HAVING max(churn) IS NOT NULL"""


def stability(training, new, numeric):
    """The index, computed value by value."""
    if not training or not new:
        return None
    if numeric:
        ordered = sorted(training)
        cuts = [ordered[-(-i * len(ordered) // 10) - 1] for i in range(1, 10)]
        training, new = [[sum(c < v for c in cuts) for v in side] for side in (training, new)]
    else:
        training, new = [[v.strip().title() for v in side] for side in (training, new)]
    total = 0.0
    for b in {*training, *new}:
        p, q = [max(side.count(b) / len(side), 0.0001) for side in (training, new)]
        total += (q - p) * math.log(q / p)
    return total


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_plain_computation(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    training = run_sql(folder, TRAINING_SQL)
    new = churn_extract_assembly(spark, folder, out_dir=str(tmp_path)).toPandas()
    got = {r.column_name: r for r in churn_drift_report(spark, folder).collect()}
    assert set(got) == {*NUMBERS, *TEXTS}
    for c, r in got.items():
        values = [side[c].dropna().tolist() for side in (training, new)]
        assert r.training_null_share == pytest.approx(1 - len(values[0]) / len(training))
        assert r.new_null_share == pytest.approx(1 - len(values[1]) / len(new))
        assert r.psi == pytest.approx(stability(*values, c in NUMBERS))


def test_tables_without_rows_or_values(spark):
    schema = "n double, t string"
    some, nulls, none = [spark.createDataFrame(rows, schema) for rows in ([(1.0, "a"), (2.0, " A ")], [(None, None)], [])]

    def report(training, new):
        return {r.column_name: tuple(r)[1:] for r in population_drift(training, new, ["n"], ["t"]).collect()}
    assert report(some, some) == {"n": (0.0, 0.0, 0.0), "t": (0.0, 0.0, 0.0)}
    assert report(some, none) == {"n": (0.0, None, None), "t": (0.0, None, None)}
    assert report(nulls, some) == {"n": (1.0, 0.0, None), "t": (1.0, 0.0, None)}
    assert report(none, none) == {"n": (None, None, None), "t": (None, None, None)}
