import pytest
from pyspark.sql import functions as F

from crmscope.plans import forecast as fc
from tests.oracle import run_sql
from crmscope.plans import revenue as rv


def test_forecast_repeats_training_quarters(spark, sf01, tmp_path):
    out = fc.revenue_forecast(spark, sf01, out_dir=str(tmp_path)).collect()
    series = run_sql(sf01, rv.QUARTER_REVENUE_SQL)
    by = {(r.year, r.quarter): r.revenue_usd for r in series.itertuples()}
    assert [(r.year, r.quarter) for r in out] == [(2024, q) for q in (1, 2, 3, 4)]
    for r in out:
        assert abs(r.revenue_usd - by[(2024, r.quarter)]) <= 1e-6 * abs(r.revenue_usd)
        assert abs(r.predicted_gbr - by[(2023, r.quarter)]) <= 1e-5 * abs(by[(2023, r.quarter)])
        assert r.predicted_deep is not None
    errors = spark.read.parquet(next(str(p) for p in tmp_path.glob("forecast/*/errors")))
    assert {(r.model, r.split) for r in errors.collect()} == {
        ("gbr", "train"), ("gbr", "test"), ("deep", "train"), ("deep", "test")}


def test_error_metrics_follow_series(spark, sf01):
    rows = {(r.model, r.split): r for r in fc.forecast_error_metrics(spark, sf01).collect()}
    assert set(rows) == {("gbr", "train"), ("gbr", "test"), ("deep", "train"), ("deep", "test")}
    series = run_sql(sf01, rv.QUARTER_REVENUE_SQL)
    y23 = {r.quarter: r.revenue_usd for r in series.itertuples() if r.year == 2023}
    y24 = {r.quarter: r.revenue_usd for r in series.itertuples() if r.year == 2024}
    mae = sum(abs(y24[q] - y23[q]) for q in y24) / len(y24)
    assert rows[("gbr", "test")].n == 4 and abs(rows[("gbr", "test")].mae - mae) <= 1e-4 * mae
    assert rows[("gbr", "train")].mae <= 1e-5 * max(y23.values())


def test_random_forest_within_training_range(spark, sf01):
    series = run_sql(sf01, rv.QUARTER_REVENUE_SQL)
    y23 = [r.revenue_usd for r in series.itertuples() if r.year == 2023]
    out = fc.revenue_forecast_random_forest(spark, sf01).collect()
    assert len(out) == 4
    for r in out:
        assert min(y23) - 1e-6 <= r.predicted_rf <= max(y23) + 1e-6


def test_next_quarter_forecast(spark, sf01, tmp_path):
    out = fc.next_quarter_forecast(spark, sf01, out_dir=str(tmp_path))
    rows = out.collect()
    ids = run_sql(sf01, "WITH l AS (" + rv.CLEAN_LINES_SQL + ") SELECT count(DISTINCT customer_id) AS n FROM l "
                  "WHERE regexp_full_match(fiscal_quarter, 'Q[1-4]-[0-9]{4}')")
    assert len(rows) == int(ids.n[0])
    assert len({(r.year, r.quarter) for r in rows}) == 1
    assert all(r.predicted_revenue_usd == r.predicted_revenue_usd for r in rows)


def test_backtest_uses_earlier_quarters_only(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(fc, "BACKTEST_MODELS", {
        "gbr": lambda: fc.GBTRegressor(labelCol="revenue_usd", maxIter=5, maxDepth=3, stepSize=0.1, seed=42),
        "forest": lambda: fc.RandomForestRegressor(labelCol="revenue_usd", numTrees=20, seed=42)})
    series = run_sql(sf01, rv.QUARTER_REVENUE_SQL)
    by = {(int(r.year), int(r.quarter)): r.revenue_usd for r in series.itertuples() if r.year == r.year}
    out = fc.forecast_backtest(spark, sf01, years=(2024,), out_dir=str(tmp_path)).collect()
    assert [(r.year, r.quarter) for r in out] == [(2024, q) for q in (1, 2, 3, 4)]
    for r in out:
        assert r.actual_usd == pytest.approx(by[2024, r.quarter]) and r.last_year_usd == pytest.approx(by[2023, r.quarter])
        earlier = [v for k, v in by.items() if k < (r.year, r.quarter)]
        assert min(earlier) <= r.predicted_forest <= max(earlier)
    history = spark.read.parquet(next(str(p) for p in tmp_path.glob("forecast/*/quarter_history")))
    # a made-up change of one quarter's revenue
    changed = history.withColumn("revenue_usd", F.when(F.col("number") == 2024 * 4 + 2, 1e12).otherwise(F.col("revenue_usd")))
    again = {r.number: (r.gbr, r.forest) for r in fc.rolling_origin(fc.quarter_history(changed.select("year", "quarter", "revenue_usd")), (2024,)).collect()}
    for r in out[:2]:
        assert again[r.year * 4 + r.quarter] == (r.predicted_gbr, r.predicted_forest)
    assert again[2024 * 4 + 4] != (out[3].predicted_gbr, out[3].predicted_forest)


def test_quarter_history_keeps_gaps(spark):
    rows = [(2020, 1, 1.0), (2020, 2, 2.0), (2020, 3, 3.0), (2020, 4, 4.0), (2021, 1, 5.0), (2021, 3, 7.0)]
    found = {r.number - 8080: (r.lag1_usd, r.lag4_usd, r.prev4_mean_usd) for r in
             fc.quarter_history(spark.createDataFrame(rows, "year int, quarter int, revenue_usd double")).collect()}
    assert found == {1: (None, None, None), 2: (1.0, None, None), 3: (2.0, None, None), 4: (3.0, None, None),
                     5: (4.0, 1.0, 2.5), 7: (None, 3.0, None)}


def test_forest_rows_are_stored_in_small_parts(spark):
    lag = spark.range(600).selectExpr("id DIV 6 AS customer_id", "id % 6 AS qi", "CAST(id AS double) AS revenue_usd", "CAST(NULL AS double) AS lag1_usd",
                                      "1.0D AS lag2_usd", "2.0D AS prev4_mean_usd", "1 AS quarter")
    rows = fc.labelled_quarters(lag, rows_per_task=50)
    assert rows.count() == 500 and rows.where("label <> revenue_usd + 1 OR lag1_usd <> 0").isEmpty()
    per_part = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_part) < 100
    assert sorted(map(tuple, fc.labelled_quarters(lag).collect())) == sorted(map(tuple, rows.collect()))
