"""How far new customers differ from those that the churn model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import tidy_title
from crmscope.operators.ordering import exact_quantiles
from crmscope.plans.customers import current
from crmscope.plans.exports import assemble_rows
from crmscope.sources.tables import export_lines

NUMBERS = ("tenure_months", "renewal_probability", "daily_active_users", "feature_adoption_pct", "support_tickets",
           "csat_score", "nps_score")
TEXTS = ("account_tier", "contract_type")
LEAST_SHARE = 0.0001


def population_drift(training: DataFrame, new: DataFrame, numbers=NUMBERS, texts=TEXTS) -> DataFrame:
    """Null shares of both tables and the population stability index, one row per column.

    Numbers are binned between the tenths of the training values, texts by their tidy form. A bin that one
    side lacks counts with a share of ``LEAST_SHARE``. The index is null if a side has no values, a null share
    if its table has no rows.
    """
    def long(df, is_new):
        columns = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text"))
                   for c in numbers]
        columns += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("number"), tidy_title(c).alias("text"))
                    for c in texts]
        return df.select(F.lit(is_new).alias("is_new"), F.inline(F.array(*columns)))

    tenths = [i / 10 for i in range(1, 10)]
    cuts = exact_quantiles(long(training, False), "column_name", "number", tenths, interpolated=False).select(
        "column_name", F.array(*[f"q{i}" for i in range(len(tenths))]).alias("cuts"))
    rows = long(training, False).unionByName(long(new, True)).join(cuts, "column_name", "left")
    number_bin = F.when(F.col("number").isNotNull(), F.coalesce(F.size(F.filter("cuts", lambda cut: cut < F.col("number"))), F.lit(0)))
    bins = rows.groupBy("column_name", F.coalesce("text", number_bin.cast("string")).alias("bin")).agg(
        F.count_if(~F.col("is_new")).alias("training"), F.count_if("is_new").alias("new"))

    valued, by_column = F.col("bin").isNotNull(), Window.partitionBy("column_name")
    totals = [F.sum(F.when(valued, F.col(c))).over(by_column) for c in ("training", "new")]
    p, q = [F.greatest(F.try_divide(F.col(c), F.col(f"{c}_values")), F.lit(LEAST_SHARE)) for c in ("training", "new")]
    both = (F.col("training_values") > 0) & (F.col("new_values") > 0)
    report = bins.select("*", totals[0].alias("training_values"), totals[1].alias("new_values")).groupBy("column_name").agg(
        *[F.try_divide(F.sum(F.when(~valued, F.col(c)).otherwise(0)), F.sum(c)).alias(f"{c}_null_share") for c in ("training", "new")],
        F.sum(F.when(valued & both, (q - p) * F.ln(q / p))).alias("psi"))
    names = training.sparkSession.createDataFrame([(c,) for c in (*numbers, *texts)], "column_name string")
    return names.join(report, "column_name", "left")


def churn_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift of each churn feature between labelled customers and the rows of new CSV extracts."""
    columns = [*NUMBERS, *TEXTS]
    training = current(spark, data_dir, [*columns, "churn"]).where("churn IS NOT NULL").select(*columns)
    return population_drift(training, assemble_rows(export_lines(spark, data_dir)).select(*columns))
