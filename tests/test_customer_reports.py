import pytest

from crmscope.plans import offers, quarters, retention
from tests.oracle import assert_same

CASES = [
    (quarters.revenue_movement, quarters.REVENUE_MOVEMENT_SQL),
    (quarters.revenue_gap_recovery, quarters.REVENUE_GAP_RECOVERY_SQL),
    (quarters.late_revenue_estimate, quarters.LATE_REVENUE_ESTIMATE_SQL),
    (retention.engagement_churn_lift, retention.ENGAGEMENT_CHURN_LIFT_SQL),
    (retention.churn_survival_curve, retention.CHURN_SURVIVAL_CURVE_SQL),
    (offers.cross_sell_recommendations, offers.CROSS_SELL_RECOMMENDATIONS_SQL),
    (offers.customer_billing_profile, offers.CUSTOMER_BILLING_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, fn, sql, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), d, sql)


def test_revenue_bridge_closes(spark, odd):
    for r in quarters.revenue_movement(spark, odd).collect():
        changes = r.new_usd + r.returned_usd + r.expansion_usd + r.contraction_usd + r.lost_usd
        assert r.opening_usd + changes == pytest.approx(r.closing_usd, rel=1e-9, abs=1e-3)
