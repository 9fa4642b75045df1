from crmscope.plans import incremental as inc
from crmscope.plans import revenue as rv
from tests.oracle import assert_same


def test_final_table_equals_full_recompute(spark, odd, tmp_path):
    out = inc.incremental_revenue_refresh(spark, odd, days_per_merge=400, out_dir=str(tmp_path))
    assert_same(out, odd, rv.CUSTOMER_QUARTER_REVENUE_SQL)
    again = inc.incremental_revenue_refresh(spark, odd, days_per_merge=400, out_dir=str(tmp_path))
    assert_same(again, odd, rv.CUSTOMER_QUARTER_REVENUE_SQL)


def test_merge_size_does_not_change_result(spark, sf001, tmp_path):
    a = inc.incremental_revenue_refresh(spark, sf001, days_per_merge=90, out_dir=str(tmp_path / "a"))
    assert_same(a, sf001, rv.CUSTOMER_QUARTER_REVENUE_SQL)


def test_resume_after_a_stop(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from crmscope.session import dataset_tag
    from crmscope.sources.tables import transactions
    out = str(tmp_path)
    root = f"{out}/incremental_revenue/{dataset_tag(sf001)}"
    tx = transactions(spark, sf001, inc.LINE_COLUMNS).withColumn(
        "_day", F.date_format(F.col("ingested_at"), "yyyy-MM-dd"))
    days = sorted(r[0] for r in tx.select("_day").distinct().collect())
    cut = days[len(days) // 2]
    # the job stops after merging the first half of the loads
    inc.apply_loads(spark, tx.where(F.col("_day") <= cut).drop("_day"), root, cut)
    resumed = inc.incremental_revenue_refresh(spark, sf001, days_per_merge=200, out_dir=out)
    assert_same(resumed, sf001, rv.CUSTOMER_QUARTER_REVENUE_SQL)


def _line(number, quarter, amount, day):
    """A made-up invoice line of customer 1 for the test, ingested on that day of 2024."""
    from datetime import datetime
    values = {"transaction_id": number, "customer_id": 1, "fiscal_quarter": quarter, "transaction_amount_local": amount,
              "fx_rate_to_usd": 1.0, "discount_pct": 0.0, "ingested_at": datetime(2024, 1, day)}
    return tuple(values[c] for c in inc.LINE_COLUMNS)


def _load(spark, sf001, *lines):
    from crmscope.sources.tables import transactions
    return spark.createDataFrame(lines, transactions(spark, sf001, inc.LINE_COLUMNS).schema)


def _revenue(spark, root):
    return sorted((r.fiscal_quarter, r.revenue_usd) for r in inc.current_revenue(spark, root).collect())


def test_null_and_empty_labels_and_moved_lines(spark, sf001, tmp_path):
    root = str(tmp_path / "revenue")
    inc.apply_loads(spark, _load(spark, sf001, _line(1, "Q1-2024", 10.0, 1), _line(2, "", 5.0, 1), _line(3, None, 7.0, 1),
                                 _line(4, "Q2-2024", 1.0, 1)), root, "2024-01-01")
    assert _revenue(spark, root) == [("", 5.0), ("Q1-2024", 10.0), ("Q2-2024", 1.0)]
    # line 1 moves to another quarter and leaves its old one empty; line 5 has no label
    inc.apply_loads(spark, _load(spark, sf001, _line(1, "Q3-2024", 20.0, 2), _line(5, None, 9.0, 2)), root, "2024-01-02")
    assert _revenue(spark, root) == [("", 5.0), ("Q2-2024", 1.0), ("Q3-2024", 20.0)]
    first, second = inc.published_merges(spark, root)
    assert set(second.parts) == {"label Q1-2024", "label Q3-2024", "none"}


def test_stop_before_publishing_leaves_the_table_as_it_was(spark, sf001, tmp_path, monkeypatch):
    import pytest
    root = str(tmp_path / "revenue")
    inc.apply_loads(spark, _load(spark, sf001, _line(1, "Q1-2024", 10.0, 1)), root, "2024-01-01")
    later = _load(spark, sf001, _line(1, "Q1-2024", 30.0, 2), _line(2, "Q1-2024", 1.0, 2))

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(inc, "publish", stop)
        with pytest.raises(RuntimeError):
            inc.apply_loads(spark, later, root, "2024-01-02")
    assert _revenue(spark, root) == [("Q1-2024", 10.0)]
    inc.apply_loads(spark, later, root, "2024-01-02")
    assert _revenue(spark, root) == [("Q1-2024", 31.0)]


def test_a_line_without_load_time_loses_no_other(spark, sf001, tmp_path, monkeypatch):
    dated, undated = _line(1, "Q1-2024", 10.0, 1), list(_line(2, "Q1-2024", 5.0, 1))
    undated[inc.LINE_COLUMNS.index("ingested_at")] = None
    rows = _load(spark, sf001, dated, tuple(undated), _line(3, "Q2-2024", 1.0, 3))
    monkeypatch.setattr(inc, "transactions", lambda *_: rows)
    for _ in range(2):
        out = inc.incremental_revenue_refresh(spark, sf001, days_per_merge=1, out_dir=str(tmp_path))
        assert sorted((r.fiscal_quarter, r.revenue_usd) for r in out.collect()) == [("Q1-2024", 15.0), ("Q2-2024", 1.0)]
