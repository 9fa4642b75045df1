"""Which values of the customers' nominal columns go with churn, each judged with all others held equal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.functions.columns import tidy_title
from crmscope.operators.encoding import level_table, one_hot_vectors
from crmscope.plans.customers import current
from crmscope.session import ensure_checkpoint_dir

TEXTS = ("account_tier", "contract_type", "legal_entity_type", "hq_vs_billing", "csm_assigned", "onboarding_completed")
REFERENCES = ("geo_id", "industry_id", "product_id")


def level_effects(rows: DataFrame, columns, label: str, penalty: float = 0.001) -> DataFrame:
    """Rows, positives, their share and the effect of every level of the nominal ``columns`` on a 0/1 ``label``.

    ``effect`` is the level's log odds against the column's first level (0) in one penalised logistic model
    of all columns together, so a level that only travels with a harmful one gets little of its own. Rows
    without a label are left out. Without rows of both labels there is no model, and effects are null.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *columns).checkpoint()
    levels = level_table(rows, columns).checkpoint()
    long = rows.select("label", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])))
    counts = long.where("level is not null").groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("label") > 0).alias("churned"))
    coded, positions = one_hot_vectors(rows, levels, columns)
    effect = F.lit(None).cast("double")
    if rows.select("label").distinct().count() > 1 and not positions.where("position is not null").isEmpty():
        model = LogisticRegression(regParam=penalty, maxIter=100).fit(coded.select("label", "features"))
        weights = rows.sparkSession.createDataFrame(list(enumerate(model.coefficients.toArray().tolist())), "position int, weight double")
        positions = positions.join(weights, "position", "left")
        effect = F.coalesce("weight", F.lit(0.0))
    return positions.withColumn("effect", effect).join(counts, ["column_name", "level"]).select(
        "column_name", "level", "customers", "churned", (F.col("churned") / F.col("customers")).alias("churn_rate"), "effect")


def churn_level_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and own effect of each tier, contract type, country, industry, product and other nominal value."""
    customers = current(spark, data_dir, [*TEXTS, *REFERENCES, "churn"])
    tidy = customers.select("churn", *[tidy_title(c).alias(c) for c in TEXTS], *REFERENCES)
    return level_effects(tidy, [*TEXTS, *REFERENCES], "churn")
