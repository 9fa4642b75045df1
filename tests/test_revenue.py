import pytest
from pyspark.sql import functions as F

from crmscope.plans import revenue as rv
from tests.oracle import assert_same

CASES = [
    (rv.customer_quarter_revenue, rv.CUSTOMER_QUARTER_REVENUE_SQL, False),
    (rv.customer_total_revenue, rv.CUSTOMER_TOTAL_REVENUE_SQL, False),
    (rv.quarter_revenue, rv.QUARTER_REVENUE_SQL, True),
    (rv.quarter_revenue_2023_2024, rv.QUARTER_REVENUE_2023_2024_SQL, True),
    (rv.quarter_trend, rv.QUARTER_TREND_SQL, True),
    (rv.quarter_label_parse, rv.QUARTER_LABEL_PARSE_SQL, False),
    (rv.revenue_by_dimension, rv.REVENUE_BY_DIMENSION_SQL, False),
    (rv.revenue_from_unit_prices, rv.REVENUE_FROM_UNIT_PRICES_SQL, False),
    (rv.revenue_summary_job, rv.REVENUE_SUMMARY_JOB_SQL, False),
    (rv.clean_transaction_lines, rv.CLEAN_LINES_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, fn, sql, ordered, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), d, sql, ordered=ordered)


def test_totals_agree(spark, sf01):
    cq = rv.customer_quarter_revenue(spark, sf01)
    ct = rv.customer_total_revenue(spark, sf01)
    q = rv.quarter_revenue(spark, sf01)
    a = cq.agg(F.sum("revenue_usd")).first()[0]
    b = ct.agg(F.sum("revenue_usd")).first()[0]
    c = q.agg(F.sum("revenue_usd")).first()[0]
    assert abs(a - b) < 1e-6 * abs(a) and abs(a - c) < 1e-6 * abs(a)


def test_latest_delivery_wins(spark):
    from datetime import datetime
    # made-up invoice lines for the test
    rows = [
        (1, 10, "Q1-2023", 100.0, 1.0, 10.0, datetime(2023, 1, 5)),
        (1, 10, "Q1-2023", 200.0, 1.0, 0.0, datetime(2023, 2, 5)),   # re-delivery wins
        (2, 10, "Q1-2023", 50.0, 2.0, None, datetime(2023, 1, 5)),    # null discount adds 0
        (3, None, "Q1-2023", 50.0, 2.0, 0.0, datetime(2023, 1, 5)),   # rejected: no customer
        (4, 11, None, 50.0, 2.0, 0.0, datetime(2023, 1, 5)),          # rejected: no label
        (4, 11, None, 50.0, 2.0, 0.0, datetime(2023, 1, 5)),          # exact repeat
        (5, 11, "Q2-2023", -30.0, 1.0, 0.0, datetime(2023, 4, 5)),    # credit note stays
    ]
    df = spark.createDataFrame(rows, "transaction_id long, customer_id long, fiscal_quarter string, "
                                     "transaction_amount_local double, fx_rate_to_usd double, "
                                     "discount_pct double, ingested_at timestamp")
    cq = {(r.customer_id, r.fiscal_quarter): (r.revenue_usd, r.lines)
          for r in rv.customer_quarter_from_lines(rv.clean_lines(df)).collect()}
    assert cq == {(10, "Q1-2023"): (200.0, 2), (11, "Q2-2023"): (-30.0, 1)}
    rej = {r.missing_column: r.rows for r in rv.rejected_counts(df).collect()}
    assert rej == {"customer_id": 1, "fiscal_quarter": 1, "transaction_amount_local": 0,
                   "fx_rate_to_usd": 0}
