import pytest

from crmscope.plans import engagement as en
from crmscope.plans import usage as us
from tests.oracle import assert_same

CASES = [
    (en.engagement_event_validation, en.ENGAGEMENT_EVENT_VALIDATION_SQL, False),
    (en.engagement_sessions, en.ENGAGEMENT_SESSIONS_SQL, False),
    (en.engagement_frequency_features, en.ENGAGEMENT_FREQUENCY_FEATURES_SQL, False),
    (en.most_active_customers, en.MOST_ACTIVE_CUSTOMERS_SQL, True),
    (us.usage_month_over_month, us.USAGE_MONTH_OVER_MONTH_SQL, False),
    (us.usage_snapshot_upsert, us.USAGE_SNAPSHOT_UPSERT_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, fn, sql, ordered, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), d, sql, ordered=ordered)


def test_upsert_rerun_is_noop(spark, sf01, tmp_path):
    a = us.usage_snapshot_upsert(spark, sf01, out_dir=str(tmp_path)).count()
    b = us.usage_snapshot_upsert(spark, sf01, out_dir=str(tmp_path)).count()
    assert a == b


def test_json_object_check(spark):
    # made-up property texts for the test
    df = spark.createDataFrame([('{"a":1}',), ('{"a":',), ('[1,2]',), ('"x"',), ('',), ('{}',),
                                ('{"a":1}]',), ('{"a":1}] x',), ('{"a":NaN}',), ('{"a":1}}',), ('{"a":1},"y":{}',), ('{"a":{"b":[1]}}',)], "p string")
    got = [r[0] for r in df.select(en.is_json_object("p")).collect()]
    assert got == [True, False, False, False, False, True, False, False, False, False, False, True]


def test_upsert_resumes_after_a_stop(spark, sf01, tmp_path, monkeypatch):
    """A merge that has written its rows but isn't published yet is done again, whole."""
    from crmscope.operators import merge
    from crmscope.session import dataset_tag
    out, published = str(tmp_path), []

    def stop(*args):
        if len(published) == 2:
            raise RuntimeError("stopped")
        published.append(args)
        publish(*args)
    publish = merge.publish
    with monkeypatch.context() as m:
        m.setattr(merge, "publish", stop)
        with pytest.raises(RuntimeError):
            us.usage_snapshot_upsert(spark, sf01, out_dir=out)
    root = f"{out}/usage/{dataset_tag(sf01)}/current_snapshots"
    assert len(merge.published_merges(spark, root)) == 2
    assert_same(us.usage_snapshot_upsert(spark, sf01, out_dir=out), sf01, us.USAGE_SNAPSHOT_UPSERT_SQL)


def test_merge_moves_the_only_row_of_a_part(spark, tmp_path):
    # made-up versions of two rows: row 1 leaves January empty, a row without a time is the oldest version
    from datetime import datetime
    from crmscope.operators.merge import merge_latest, read_merged
    schema, root = "id int, month string, value int, at timestamp", str(tmp_path / "t")

    def load(*rows, batch):
        return merge_latest(spark, root, spark.createDataFrame(rows, schema), "id", "at", "month", batch)
    assert read_merged(spark, root, schema).count() == 0
    load((1, "01", 10, datetime(2024, 1, 1)), (2, "02", 20, None), batch="a")
    assert load((1, "03", 11, datetime(2024, 1, 2)), (2, None, 21, datetime(2024, 1, 2)), batch="b") == {"label 01", "label 02", "label 03", "none"}
    assert load((1, "09", 0, datetime(2025, 1, 1)), batch="b") == {"label 01", "label 02", "label 03", "none"}
    assert load((1, "01", 9, datetime(2023, 1, 1)), (2, "02", 8, None), batch="c")
    assert sorted((r.id, r.month, r.value) for r in read_merged(spark, root, schema).collect()) == [(1, "03", 11), (2, None, 21)]
