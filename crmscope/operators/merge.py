"""Tables that take batches of newer rows, never half-written and never twice.

A merged table is split into parts (a month, a quarter). A merge writes the parts that it changes
to a folder of its own; then one record publishes them all. The rows of a part are those of the
last published merge that names it. So nothing is rewritten in place: a merge that stops midway
stays unseen and is done again, and readers meet either the old rows or the new ones.

Layout below the table's root: ``rows/merge=<merge>/part=<part>`` and the records in ``merges``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crmscope.operators.dedup import latest_per_key
from crmscope.session import ensure_checkpoint_dir, path_exists

MERGE_SCHEMA = "number int, merge string, batch string, parts array<string>"


def part_name(value: Column) -> Column:
    """Folder name of a part; a null value has one of its own."""
    return F.coalesce(F.concat(F.lit("label "), value.cast("string")), F.lit("none"))


def published_merges(spark: SparkSession, root: str) -> list[Row]:
    """Records of the published merges, oldest first."""
    path = f"{root}/merges"
    return spark.read.schema(MERGE_SCHEMA).parquet(path).orderBy("number").collect() if path_exists(spark, path) else []


def new_merge(merges: list[Row]) -> tuple[int, str]:
    """Number and name of the merge that follows ``merges``."""
    number = len(merges) + 1
    return number, f"{number:06d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, number: int, merge: str, batch: str | None, parts: set[str]) -> None:
    spark.createDataFrame([(number, merge, batch, sorted(parts))], MERGE_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{root}/merges")


def current_rows(spark: SparkSession, path: str, schema: str, merges: list[Row]) -> DataFrame:
    """Each part as its last merge left it, with ``part``."""
    newest = {part: m.merge for m in merges for part in m.parts}
    if not newest:
        return spark.createDataFrame([], f"{schema}, merge string, part string").drop("merge")
    current = F.lit(False)
    for merge in sorted(set(newest.values())):
        current = current | ((F.col("merge") == merge) & F.col("part").isin([p for p, m in newest.items() if m == merge]))
    return spark.read.schema(f"{schema}, merge string, part string").parquet(path).where(current).drop("merge")


def columns_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "part")


def read_merged(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table as the last published merge left it; without any merge it is empty."""
    return current_rows(spark, f"{root}/rows", schema, published_merges(spark, root)).drop("part")


def replace_parts(spark: SparkSession, root: str, rows: DataFrame, parts: set[str], batch: str | None = None) -> None:
    """Make ``rows`` (with ``part``) the content of ``parts``; a part without rows is empty from now on."""
    number, merge = new_merge(published_merges(spark, root))
    # The hint lets Spark deal out a part by its size: a large month has many writers, a small one has one.
    rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{root}/rows/merge={merge}")
    publish(spark, root, number, merge, batch, parts)


def merge_latest(spark: SparkSession, root: str, batch: DataFrame, keys: str | Sequence[str], order_col: str,
                 part_col: str, batch_id: str | None = None) -> set[str]:
    """Merge rows into the table at ``root``: of each key, the row with the greatest ``order_col`` stays.

    Returns the parts that the batch changed, those that a moved key has left included. A batch whose
    ``batch_id`` is published already changes nothing, and gives the parts that it changed then.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    merges = published_merges(spark, root)
    for m in merges:
        if batch_id is not None and m.batch == batch_id:
            return set(m.parts)
    ensure_checkpoint_dir(spark)
    new = latest_per_key(batch, keys, order_col).withColumn("part", part_name(F.col(part_col))).checkpoint(eager=True)
    stored = current_rows(spark, f"{root}/rows", columns_of(new), merges)
    replaced = stored.select(*keys, "part").join(new.select(*keys), keys, "left_semi")
    parts = {r.part for r in new.select("part").union(replaced.select("part")).distinct().collect()}
    if parts:
        touched = stored.where(F.col("part").isin(sorted(parts)))
        replace_parts(spark, root, latest_per_key(touched.unionByName(new), keys, order_col), parts, batch_id)
    return parts
