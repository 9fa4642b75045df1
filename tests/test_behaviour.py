from datetime import datetime, timedelta, timezone

import pytest

from crmscope.plans import behaviour as bh
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, tmp_path, which):
    d = request.getfixturevalue(which)
    assert_same(bh.churn_behaviour_table(spark, d, out_dir=str(tmp_path)), d, bh.CHURN_BEHAVIOUR_TABLE_SQL)


def test_later_corrections_change_nothing(spark):
    # made-up deliveries of one line: the second one arrives after the date in question
    as_of = datetime(2024, 6, 1, tzinfo=timezone.utc)
    loads = [(1, "first", as_of - timedelta(days=9)), (1, "second", as_of - timedelta(days=2)), (1, "late", as_of), (2, "late", as_of + timedelta(days=1))]
    found = bh.known_at(spark.createDataFrame(loads, "id int, version string, loaded timestamp"), as_of, "loaded", "id")
    assert [(r.id, r.version) for r in found.collect()] == [(1, "second")]
