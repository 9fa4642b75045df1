"""Revenue forecasting: quarter totals with boosted and random-forest regressors on
(year, quarter), their training and hold-out errors, and a per-customer next-quarter
forecast from lag features.

The heavy part, reducing all invoice lines to quarter or customer-quarter totals, is a
distributed aggregate; the models train on those totals with MLlib.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import label_well_formed
from crmscope.operators.metrics import regression_metrics
from crmscope.plans import revenue as rv
from crmscope.plans.transactions import customer_quarter_lag_frame
from crmscope.session import dataset_tag, ensure_checkpoint_dir, output_path
from crmscope.sources import sinks

# Model presets: name -> (trees, depth, learning rate).
GBR_PRESETS = {"gbr": (100, 3, 0.1), "deep": (200, 6, 0.3)}


def quarter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    q = rv.quarter_revenue(spark, data_dir)
    return q.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())


def _features(df: DataFrame, cols, out="features") -> DataFrame:
    """Assemble ``cols`` (cast to double) into a vector column, keeping the originals."""
    tmp = [f"_x_{c}" for c in cols]
    with_x = df.withColumns({t: F.col(c).cast("double") for t, c in zip(tmp, cols)})
    return VectorAssembler(inputCols=tmp, outputCol=out).transform(with_x).drop(*tmp)


def fit_quarter_models(train: DataFrame, seed: int = 42) -> dict:
    """Fit the boosted presets and the random forest on (year, quarter) -> revenue."""
    data = _features(train, ["year", "quarter"]).cache()
    models = {}
    for name, (trees, depth, rate) in GBR_PRESETS.items():
        models[name] = GBTRegressor(labelCol="revenue_usd", maxIter=trees, maxDepth=depth, stepSize=rate,
                                    lossType="squared", seed=seed).fit(data)
    models["rf"] = RandomForestRegressor(labelCol="revenue_usd", numTrees=100, seed=seed).fit(data)
    data.unpersist()
    return models


def predict(models: dict, df: DataFrame, names) -> DataFrame:
    out = _features(df, ["year", "quarter"])
    for n in names:
        out = models[n].setPredictionCol(f"predicted_{n}").transform(out)
    return out.drop("features")


def _split(series: DataFrame, train_year: int, test_year: int):
    return series.where(F.col("year") == train_year), series.where(F.col("year") == test_year)


def revenue_forecast(spark: SparkSession, data_dir: str, train_year: int = 2023, test_year: int = 2024,
                     out_dir: str | None = None) -> DataFrame:
    """Quarter totals, both boosted regressors trained on one year, each quarter of the
    next year predicted beside its actual; models, totals, forecast and errors written."""
    root = output_path(spark, "forecast", dataset_tag(data_dir), out_dir=out_dir)
    series = quarter_series(spark, data_dir)
    sinks.write_table(series, f"{root}/quarter_totals", partitions=1)
    series = spark.read.parquet(f"{root}/quarter_totals")
    train, test = _split(series, train_year, test_year)
    models = fit_quarter_models(train)
    for n in ("gbr", "deep"):
        models[n].write().overwrite().save(f"{root}/model_{n}")
    fc = predict(models, test, ["gbr", "deep"]).select(
        "fiscal_quarter", "year", "quarter", "revenue_usd", "predicted_gbr", "predicted_deep") \
        .orderBy("year", "quarter")
    sinks.write_table(fc, f"{root}/forecast", partitions=1)
    sinks.write_table(error_table(models, train, test), f"{root}/errors", partitions=1)
    return spark.read.parquet(f"{root}/forecast").orderBy("year", "quarter")


def error_table(models: dict, train: DataFrame, test: DataFrame, names=("gbr", "deep")) -> DataFrame:
    parts = []
    for split, df in (("train", train), ("test", test)):
        pred = predict(models, df, names)
        for n in names:
            parts.append(regression_metrics(
                pred.select("revenue_usd", F.col(f"predicted_{n}").alias("p")), "revenue_usd", "p")
                .select(F.lit(n).alias("model"), F.lit(split).alias("split"), "n", "mae", "rmse", "r2"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_error_metrics(spark: SparkSession, data_dir: str, train_year: int = 2023,
                           test_year: int = 2024) -> DataFrame:
    train, test = _split(quarter_series(spark, data_dir), train_year, test_year)
    return error_table(fit_quarter_models(train), train, test)


def revenue_forecast_random_forest(spark: SparkSession, data_dir: str, train_year: int = 2023,
                                   test_year: int = 2024) -> DataFrame:
    train, test = _split(quarter_series(spark, data_dir), train_year, test_year)
    data = _features(train, ["year", "quarter"])
    rf = RandomForestRegressor(labelCol="revenue_usd", numTrees=100, seed=42, predictionCol="predicted_rf").fit(data)
    return rf.transform(_features(test, ["year", "quarter"])).select(
        F.col("year").cast("int"), F.col("quarter").cast("int"), "revenue_usd", "predicted_rf") \
        .orderBy("year", "quarter")


# A forest keeps, with every row, how often each of its trees draws it: about half a kilobyte for 100 trees.
ROWS_PER_TASK = 100_000
LAG_FEATURES = ["lag1_usd", "lag2_usd", "prev4_mean_usd", "revenue_usd", "quarter"]


def labelled_quarters(lag: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The lag features of each quarter that has a next one in its series, with that one's revenue as ``label``.

    The rows are stored, in parts of about ``rows_per_task``.
    """
    nxt = lag.select("customer_id", (F.col("qi") - 1).alias("qi"), F.col("revenue_usd").alias("label"))
    rows = lag.join(nxt, ["customer_id", "qi"]).select(
        "customer_id", "qi", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in LAG_FEATURES])
    parts = -(-lag.count() // rows_per_task)
    if parts > 1:
        # The forest draws its rows by their place, so a fixed order makes a rerun grow the same trees.
        rows = rows.repartition(parts, "customer_id", "qi").sortWithinPartitions("customer_id", "qi")
    ensure_checkpoint_dir(lag.sparkSession)
    return rows.checkpoint()


def next_quarter_forecast(spark: SparkSession, data_dir: str, holdout_quarters: int = 4, seed: int = 42,
                          out_dir: str | None = None) -> DataFrame:
    """Random forest on lag features: rows whose next quarter falls in the last
    ``holdout_quarters`` quarters of the data are held out and scored (MAE, RMSE written
    with the model); every customer's latest row then predicts the quarter after the data."""
    root = output_path(spark, "forecast", dataset_tag(data_dir), out_dir=out_dir)
    cq = rv.customer_quarter_from_lines(rv._clean(spark, data_dir))
    lag = customer_quarter_lag_frame(cq).withColumn("qi", F.col("year") * 4 + F.col("quarter") - 1)
    lag_path = f"{root}/lag_features"
    sinks.write_table(lag, lag_path)
    lag = spark.read.parquet(lag_path)
    last_qi = lag.agg(F.max("qi")).first()[0]
    vec = VectorAssembler(inputCols=LAG_FEATURES, outputCol="features")
    data = vec.transform(labelled_quarters(lag))
    cut = last_qi - holdout_quarters   # label quarter = qi + 1 > cut  -> held out
    train = data.where(F.col("qi") + 1 <= cut)
    test = data.where(F.col("qi") + 1 > cut)
    rf = RandomForestRegressor(labelCol="label", numTrees=100, seed=seed).fit(train)
    rf.write().overwrite().save(f"{root}/next_quarter_model")
    metrics = regression_metrics(rf.transform(test), "label", "prediction") \
        .select(F.lit("next_quarter_rf").alias("model"), "n", "mae", "rmse", "r2")
    sinks.write_table(metrics, f"{root}/next_quarter_holdout", partitions=1)
    latest = lag.groupBy("customer_id").agg(F.max("qi").alias("qi")).join(lag, ["customer_id", "qi"])
    latest = vec.transform(latest.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                                          for c in LAG_FEATURES]))
    target = last_qi + 1
    return rf.transform(latest).select(
        "customer_id", F.lit(target // 4).cast("int").alias("year"), F.lit(target % 4 + 1).cast("int").alias("quarter"),
        F.col("prediction").alias("predicted_revenue_usd"))


BACKTEST_FEATURES = ["quarter", "lag1_usd", "lag4_usd", "prev4_mean_usd"]
BACKTEST_MODELS = {
    "gbr": lambda: GBTRegressor(labelCol="revenue_usd", maxIter=100, maxDepth=3, stepSize=0.1, lossType="squared", seed=42),
    "forest": lambda: RandomForestRegressor(labelCol="revenue_usd", numTrees=100, seed=42),
}


def quarter_history(series: DataFrame) -> DataFrame:
    """Quarter totals with the revenue one and four quarters before and the mean of the four before.

    A figure is null where one of its quarters is absent. One row per quarter, so the window is a few rows.
    """
    numbered = series.withColumn("number", F.col("year") * 4 + F.col("quarter"))

    def before(first: int, last: int):
        return Window.orderBy("number").rangeBetween(-first, -last)
    complete = F.count("revenue_usd").over(before(4, 1)) == 4
    return numbered.select(
        "number", "year", "quarter", "revenue_usd", F.sum("revenue_usd").over(before(1, 1)).alias("lag1_usd"),
        F.sum("revenue_usd").over(before(4, 4)).alias("lag4_usd"),
        F.when(complete, F.avg("revenue_usd").over(before(4, 1))).alias("prev4_mean_usd"))


def rolling_origin(history: DataFrame, years, parallel: int = 4) -> DataFrame:
    """Every quarter of ``years`` predicted by models fitted anew on the quarters before it, and on no other.

    A quarter whose own features or training quarters are missing gets no prediction. The fits are
    independent Spark jobs and run side by side.
    """
    spark = history.sparkSession
    known = history.na.drop(subset=[*BACKTEST_FEATURES, "revenue_usd"])
    rows = _features(known, BACKTEST_FEATURES).select("number", "revenue_usd", "features").coalesce(1).cache()
    tested = [r.number for r in history.where(F.col("year").isin(list(years))).select("number").collect()]
    numbers = {r.number for r in rows.select("number").collect()}

    def predict_one(task):
        number, name = task
        if number not in numbers or min(numbers) >= number:
            return number, name, None
        model = BACKTEST_MODELS[name]().fit(rows.where(F.col("number") < number))
        return number, name, float(model.transform(rows.where(F.col("number") == number)).first().prediction)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        found = list(pool.map(predict_one, [(n, name) for n in tested for name in BACKTEST_MODELS]))
    rows.unpersist()
    predicted = spark.createDataFrame(found, "number int, model string, value double")
    return predicted.groupBy("number").pivot("model", list(BACKTEST_MODELS)).agg(F.first("value"))


def forecast_backtest(spark: SparkSession, data_dir: str, years=(2023, 2024), out_dir: str | None = None) -> DataFrame:
    """Each quarter of ``years`` beside last year's value and two predictions made from earlier quarters only.

    Writes the rows, and the mean absolute error of both models and of last year's value.
    """
    root = output_path(spark, "forecast", dataset_tag(data_dir), out_dir=out_dir)
    series = rv.quarter_revenue(spark, data_dir).where(label_well_formed())
    history = spark.read.parquet(sinks.write_table(quarter_history(series), f"{root}/quarter_history", partitions=1))
    tested = history.join(rolling_origin(history, years), "number").select(
        "year", "quarter", F.col("revenue_usd").alias("actual_usd"), F.col("lag4_usd").alias("last_year_usd"),
        F.col("gbr").alias("predicted_gbr"), F.col("forest").alias("predicted_forest"))
    out = spark.read.parquet(sinks.write_table(tested, f"{root}/backtest", partitions=1))
    errors = out.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("forecast"), F.abs(F.col(c) - F.col("actual_usd")).alias("error"))
        for c in ("predicted_gbr", "predicted_forest", "last_year_usd")])).alias("e")).groupBy("e.forecast").agg(
        F.count("e.error").alias("quarters"), F.avg("e.error").alias("mean_absolute_error"))
    sinks.write_table(errors, f"{root}/backtest_errors", partitions=1)
    return out.orderBy("year", "quarter")
