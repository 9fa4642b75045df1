"""Keeping one version per key: latest delivery, current master record, exact repeats.

Each is one hash shuffle on the key. ``latest_per_key`` windows over a near-unique
key (a delivery id); ``current_records`` is an aggregate with a map-side partial step,
so a key with many versions is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_list(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_per_key(df: DataFrame, keys, order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows tied on key and order column must be copies (the tables promise this), so any
    of them gives the same result. Implemented as ``row_number() = 1`` over a window on
    the key: one hash shuffle and one sort, measured faster than a struct ``max``
    aggregate, which cannot use hash aggregation. The key is near-unique (a line has a
    handful of deliveries), so window partitions stay small. Null keys form one group.
    """
    keys = _as_list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def current_records(df: DataFrame, key: str = "customer_id", ts: str = "updated_at",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One current record per non-null key.

    Keeps the rows with the latest ``ts``; when several such rows differ, each column
    takes its largest non-null value among them. ``max(struct(ts, c))`` does this per
    column in a single aggregate: structs order by ``ts`` first and a null ``c`` sorts
    below any value.
    """
    cols = [c for c in (columns or df.columns) if c not in (key, ts)]
    aggs = [F.max(F.struct(F.col(ts), F.col(c))).alias(f"_m_{i}") for i, c in enumerate(cols)]
    out = (df.where(F.col(key).isNotNull())
           .groupBy(key)
           .agg(F.max(ts).alias(ts), *aggs))
    sel = [F.col(key)] + [F.col(f"_m_{i}")[c].alias(c) for i, c in enumerate(cols)] + [F.col(ts)]
    order = [key, *cols, ts] if columns is None else [key, *cols, ts]
    out = out.select(*sel)
    if columns is None:
        return out.select(*df.columns)
    return out.select(*[c for c in order if c in out.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows (all columns equal)."""
    return df.dropDuplicates()
