import pytest

from crmscope.plans import customers as cu
from tests.oracle import assert_same

CASES = [
    (cu.current_customer_records, cu.CURRENT_CUSTOMER_RECORDS_SQL, False),
    (cu.customers_with_transactions, cu.CUSTOMERS_WITH_TRANSACTIONS_SQL, False),
    (cu.numeric_describe, cu.NUMERIC_DESCRIBE_SQL, True),
    (cu.text_describe, cu.TEXT_DESCRIBE_SQL, True),
    (cu.column_distinct_counts, cu.COLUMN_DISTINCT_COUNTS_SQL, False),
    (cu.categorical_value_counts, cu.CATEGORICAL_VALUE_COUNTS_SQL, False),
    (cu.numeric_skewness, cu.NUMERIC_SKEWNESS_SQL, True),
    (cu.feature_correlation_matrix, cu.FEATURE_CORRELATION_MATRIX_SQL, False),
    (cu.sparse_column_report, cu.SPARSE_COLUMN_REPORT_SQL, False),
    (cu.segment_column_groups, cu.SEGMENT_COLUMN_GROUPS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, fn, sql, ordered, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), d, sql, ordered=ordered)


def test_tidy_title(spark):
    from crmscope.functions.columns import tidy_title
    df = spark.createDataFrame([(" GOLD ",), ("month-to-month",), ("2year x",), ("mid-market",),
                                (None,), ("",), ("Multi-Year",)], "v string")
    got = [r[0] for r in df.select(tidy_title("v")).collect()]
    assert got == ["Gold", "Month-To-Month", "2Year X", "Mid-Market", None, "", "Multi-Year"]
    again = df.select(tidy_title("v").alias("v")).select(tidy_title("v")).collect()
    assert [r[0] for r in again] == got


def test_current_records_takes_largest_tied_value(spark):
    from datetime import datetime
    from crmscope.operators.dedup import current_records
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    # made-up master rows for the test
    df = spark.createDataFrame([
        (1, "a", None, t1), (1, "b", 5.0, t2), (1, None, 3.0, t2),
        (2, "x", 1.0, t1), (None, "z", 9.0, t2)], "customer_id long, name string, v double, updated_at timestamp")
    got = {r.customer_id: (r.name, r.v, r.updated_at) for r in current_records(df).collect()}
    assert got == {1: ("b", 5.0, t2), 2: ("x", 1.0, t1)}
