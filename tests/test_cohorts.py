import pytest

from crmscope.plans import cohorts
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(cohorts.revenue_cohort_retention(spark, d), d, cohorts.REVENUE_COHORT_RETENTION_SQL)


def test_offset_zero_is_whole_cohort(spark, sf01):
    rows = cohorts.revenue_cohort_retention(spark, sf01).where("quarter_offset = 0").collect()
    assert rows and all(r.active_customers == r.cohort_customers and r.retention == 1.0 for r in rows)
