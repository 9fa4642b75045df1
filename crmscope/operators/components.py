"""Connected components of a link table, by distributed label passing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.session import scratch_path


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that its estimated size is that of its files.

    ``checkpoint()`` would keep the estimate of the joins before it, and each pass would multiply the last one's.
    """
    path = scratch_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the undirected links ``a``, ``b``.

    Each pass gives every node the smallest label among itself and its neighbours, then
    that label's own label, so labels travel twice as far with every pass. Passes end when no
    label changes. Labels are combined before each shuffle, so a node with very many links
    is no hot spot. The tables are merged, never broadcast: the driver holds none of them, however many
    nodes there are. Nodes without links are not listed; an empty table gives an empty one.
    """
    both = _stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = _stored(both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("component")))
    while True:
        near = both.join(labels.hint("merge"), both.b == labels.node).groupBy("a").agg(F.min("component").alias("low"))
        lower = labels.join(near.hint("merge"), labels.node == near.a).select("node", F.col("component").alias("old"),
                                                                F.least("component", "low").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        passed = _stored(lower.join(jump.hint("merge"), "via").select(
            "node", F.least("via", "further").alias("component"), (F.least("via", "further") < F.col("old")).alias("moved")
        ))
        labels = passed.select("node", "component")
        if passed.where("moved").isEmpty():
            return labels
