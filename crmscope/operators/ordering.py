"""Order-dependent operators that stay exact and balanced when one key holds a large
share of the rows: global positions, gap-free sequence numbers and per-key ordered
scans (previous values, running sums, row index).

Why not ``Window.partitionBy(key)``: a window sends every row of a key to one task, so
a customer holding a third of all lines would be sorted and scanned by one core. Here
the rows are range-partitioned on the full ordering (key, then order columns, then a
unique tiebreak), which splits even a single hot key evenly over partitions. Each
partition is scanned on its own, and what crosses a partition boundary (running sums,
the last two values, row counts of the key that continues) is carried over through a
summary table with one row per partition - its size is bounded by the partition count,
never by the data - that is broadcast back.

Positions come from ``monotonically_increasing_id`` taken right after the sort (the
partition index sits in the upper bits). The sorted, numbered rows are checkpointed to
the shared checkpoint folder, so positions are computed once and a lost executor
re-reads them instead of re-sorting differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmscope.session import ensure_checkpoint_dir

POS = "_pos"
PID = "_pid"
_LOW_BITS = (1 << 33) - 1


def numbered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Globally sorted rows with ``_pos`` (increasing in sort order) and ``_pid``.

    The result is checkpointed (reliable, in the shared checkpoint folder).
    """
    ensure_checkpoint_dir(df.sparkSession)
    s = df.orderBy(*order).withColumn(POS, F.monotonically_increasing_id())
    s = s.checkpoint(eager=True)
    return s.withColumn(PID, F.shiftright(F.col(POS), 33))


def _partition_offsets(s: DataFrame) -> DataFrame:
    """Rows before each partition: one row per non-empty partition, broadcast-sized."""
    counts = s.groupBy(PID).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(PID, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))


def sequence_numbers(df: DataFrame, order: Sequence[Column], start: int = 0,
                     name: str = "seq_id") -> DataFrame:
    """``start + position`` (positions from 1) in the given total order; no gaps or repeats.

    ``order`` must be a total order (end it with a unique column) for the numbering to
    be independent of partitioning.
    """
    s = numbered(df, order)
    offs = _partition_offsets(s)
    within = F.col(POS).bitwiseAND(F.lit(_LOW_BITS))
    return (s.join(F.broadcast(offs), PID)
            .withColumn(name, (F.lit(start) + F.col("_before") + within + 1).cast("bigint"))
            .drop(POS, PID, "_before"))


def ordered_scan(df: DataFrame, key: str, order: Sequence[Column], value: str) -> DataFrame:
    """Per-key scan in ``order``: adds, for each row,

    - ``_prev1``, ``_prev2``: ``value`` of the previous one and two rows of the same key
    - ``_run_sum``: sum of the non-null ``value`` up to and including this row (null
      until the first non-null value)
    - ``_run_cnt``: count of non-null ``value`` up to this row
    - ``_row``: 1-based row index within the key

    ``order`` must make the order within a key total (end it with a unique column).
    """
    s = numbered(df, [F.col(key).asc_nulls_last(), *order])
    w = Window.partitionBy(PID, key).orderBy(POS)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = s.select(
        "*",
        F.lag(value, 1).over(w).alias("_l1"), F.lag(value, 2).over(w).alias("_l2"),
        F.row_number().over(w).alias("_rn"),
        F.sum(value).over(run).alias("_lsum"), F.count(value).over(run).alias("_lcnt"))

    # One summary row per non-empty partition: its first key, and the last row's key,
    # value, previous value and running figures (those of the key that may continue).
    summ = local.groupBy(PID).agg(
        F.min(F.struct(F.col(POS), F.col(key).alias("k"))).alias("first"),
        F.max(F.struct(F.col(POS), F.col(key).alias("k"), F.col(value).alias("v"),
                       F.col("_l1").alias("l1"), F.col("_rn").alias("rn"),
                       F.col("_lsum").alias("sum"), F.col("_lcnt").alias("cnt"))).alias("last"))
    summ = summ.select(PID, F.col("first.k").alias("first_key"), F.col("last.k").alias("last_key"),
                       F.col("last.v").alias("last_v"), F.col("last.l1").alias("last_l1"),
                       F.col("last.rn").alias("last_rn"), F.col("last.sum").alias("last_sum"),
                       F.col("last.cnt").alias("last_cnt"))
    # A key is the last key of a contiguous run of partitions; running totals over that
    # run give the key's figures up to the end of each partition.
    by_key = Window.partitionBy("last_key").orderBy(PID)
    by_key_run = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summ = summ.select(
        PID, "first_key", "last_key", "last_v",
        F.sum("last_sum").over(by_key_run).alias("end_sum"),
        F.sum("last_cnt").over(by_key_run).alias("end_cnt"),
        F.sum("last_rn").over(by_key_run).alias("end_rows"),
        F.when(F.col("last_rn") >= 2, F.col("last_l1"))
        .otherwise(F.lag("last_v", 1).over(by_key)).alias("end_prev"))
    # Carry into partition p = figures at the end of the previous non-empty partition,
    # when that partition ends with the key p starts with.
    seq = Window.orderBy(PID)
    carry = summ.select(
        PID, "first_key",
        F.lag("last_key", 1).over(seq).alias("c_key"), F.lag("last_v", 1).over(seq).alias("c_v"),
        F.lag("end_prev", 1).over(seq).alias("c_prev"), F.lag("end_sum", 1).over(seq).alias("c_sum"),
        F.lag("end_cnt", 1).over(seq).alias("c_cnt"), F.lag("end_rows", 1).over(seq).alias("c_rows"))
    carry = carry.where(F.col("c_key").isNotNull() & (F.col("c_key") == F.col("first_key"))) \
        .drop("first_key")

    j = local.join(F.broadcast(carry), PID, "left")
    cont = F.col("c_key").isNotNull() & (F.col(key) == F.col("c_key"))
    rn = F.col("_rn")
    prev1 = F.when(rn >= 2, F.col("_l1")).when(cont, F.col("c_v"))
    prev2 = F.when(rn >= 3, F.col("_l2")).when(cont & (rn == 2), F.col("c_v")) \
        .when(cont & (rn == 1), F.col("c_prev"))
    run_sum = F.when(cont & F.col("c_sum").isNotNull(),
                     F.coalesce(F.col("_lsum"), F.lit(0.0)) + F.col("c_sum")).otherwise(F.col("_lsum"))
    run_cnt = F.col("_lcnt") + F.when(cont, F.coalesce(F.col("c_cnt"), F.lit(0))).otherwise(F.lit(0))
    row = rn + F.when(cont, F.col("c_rows")).otherwise(F.lit(0))
    return j.select(*df.columns, prev1.alias("_prev1"), prev2.alias("_prev2"),
                    run_sum.alias("_run_sum"), run_cnt.cast("bigint").alias("_run_cnt"),
                    row.cast("bigint").alias("_row"))


# Relative rank error of the sketches that bracket quantiles, as its inverse.
SKETCH_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, group: str | None, value: str, probs: Sequence[float], interpolated: bool = True) -> DataFrame:
    """Exact linearly interpolated quantiles per group (position p * (n - 1) from 0).

    With ``interpolated=False``, the smallest value with at least the share p of all values at or below it.

    A first pass sketches each group; two sketched values bracket every wanted position with certainty.
    A second pass counts the values below each bracket and those within it, combined before the shuffle.
    Only the few distinct values within a bracket, about one in a thousand, are put in order; a group of
    under half of ``SKETCH_ACCURACY`` values is its own bracket. Result columns: the group, ``n`` and ``q0``,
    ``q1``... in ``probs`` order. A group without values has no row.
    """
    g = F.col(group) if group else F.lit(0)
    v = df.select(g.alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 4 / SKETCH_ACCURACY
    edges = [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)]
    groups = v.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"),
                                 F.percentile_approx("_v", edges, SKETCH_ACCURACY).alias("_edges"))
    small = F.col("_n") < SKETCH_ACCURACY // 2
    brackets = groups.select(F.col("_g").alias("_h"), F.array(*[
        F.struct(F.lit(i).alias("i"), F.when(small, F.col("_low")).otherwise(F.col("_edges")[2 * i]).alias("low"),
                 F.when(small, F.col("_high")).otherwise(F.col("_edges")[2 * i + 1]).alias("high")) for i in range(len(probs))]).alias("_brackets"))
    # Of the values below a bracket only the number matters: they all count for the null value.
    counted = v.join(brackets, F.col("_g").eqNullSafe(F.col("_h"))).select("_g", "_v", F.explode("_brackets").alias("b")) \
        .where(F.col("_v") <= F.col("b.high")) \
        .groupBy("_g", "b.i", F.when(F.col("_v") >= F.col("b.low"), F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy("_g", "i").orderBy(F.col("_v").asc_nulls_first()))
    placed = counted.withColumn("_upto", upto).join(groups.select(F.col("_g").alias("_h"), "_n"), F.col("_g").eqNullSafe(F.col("_h")))
    if interpolated:
        at = (F.col("_n") - 1) * F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1)
    else:
        shares = F.array(*[F.lit(str(p)).cast("decimal(18,17)") for p in probs])
        at = F.greatest(F.ceil(F.col("_n") * F.element_at(shares, F.col("i") + 1)).cast("bigint") - 1, F.lit(0))
    low = F.floor(at)
    points = placed.groupBy("_g", "i", "_n").agg(
        F.min(F.when(F.col("_upto") > low, F.col("_v"))).alias("low"),
        F.min(F.when(F.col("_upto") > F.least(low + 1, F.col("_n") - 1), F.col("_v"))).alias("high"), F.first(at - low).alias("share"))
    q = F.col("low") + F.col("share") * (F.col("high") - F.col("low"))
    return points.groupBy(F.col("_g").alias(group or "_group"), F.col("_n").alias("n")).agg(
        *[F.max(F.when(F.col("i") == i, q)).alias(f"q{i}") for i in range(len(probs))])


# Quantiles of about this many rows tell where those of all rows lie.
ROWS_FOR_BRACKETS = 100_000


def column_quantiles(df: DataFrame, columns: dict[str, Column], probs: Sequence[float]) -> dict[str, list[float]]:
    """Exact linearly interpolated quantiles of several columns at once, by name; a column without values is left out.

    Sampled rows give a bracket around each quantile. The values below it are only counted, those within it are put
    in order. Should a quantile lie outside its bracket after all, it is looked for among all values.
    """
    if not columns:
        return {}
    names = [f"v{i}" for i in range(len(columns))]
    v = df.select(*[c.cast("double").alias(n) for n, c in zip(names, columns.values())])
    whole = v.agg(*[F.struct(F.count(n).alias("n"), F.min(n).alias("low"), F.max(n).alias("high")).alias(n) for n in names]).first()
    used = [n for n in names if whole[n].n]
    if not used:
        return {}
    share = min(1.0, ROWS_FOR_BRACKETS / max(whole[n].n for n in used))
    # Eight times the standard error of a sampled rank, and more.
    margin = {n: 0.001 + 4 / (share * whole[n].n) ** 0.5 for n in used}
    edges = {n: [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin[n], margin[n])] for n in used}
    sampled = (v if share == 1 else v.sample(share, 42)).agg(*[F.percentile_approx(n, edges[n], SKETCH_ACCURACY).alias(n) for n in used]).first()
    out, todo = {name: [None] * len(probs) for name, n in zip(columns, names) if n in used}, []
    for name, n in zip(columns, names):
        for i, p in enumerate(probs if n in used else ()):
            low, high = sampled[n][2 * i:2 * i + 2] if sampled[n] else (whole[n].low, whole[n].high)
            todo.append((name, i, n, whole[n].low if edges[n][2 * i] == 0 else low,
                         whole[n].high if edges[n][2 * i + 1] == 1 else high, (whole[n].n - 1) * float(p)))
    while todo:
        sizes = v.agg(*[F.struct(F.count_if(F.col(n) < low).alias("below"), F.count_if(F.col(n) <= high).alias("upto")).alias(f"b{i}")
                        for i, (_, _, n, low, high, _) in enumerate(todo)]).first()
        next_to = [(int(at), min(int(at) + 1, whole[n].n - 1)) for _, _, n, _, _, at in todo]
        missed = [b for b, size, (first, last) in zip(todo, sizes, next_to) if first < size.below or last >= size.upto]
        order = []
        for bracket, size, (first, last) in zip(todo, sizes, next_to):
            name, i, n, low, high, _ = bracket
            if low == high and bracket not in missed:
                out[name][i] = low
            elif bracket not in missed:
                order.append((bracket, first - size.below, last - size.below))
        if order:
            within = F.array(*[F.when(F.col(n).between(low, high), F.struct(F.lit(k).alias("k"), F.col(n).alias("v")))
                               for k, ((_, _, n, low, high, _), _, _) in enumerate(order)])
            counted = v.select(F.explode(F.array_compact(within)).alias("b")).groupBy("b.k", "b.v").agg(F.count(F.lit(1)).alias("c"))
            upto = F.sum("c").over(Window.partitionBy("k").orderBy("v"))
            first, last = (F.element_at(F.array(*[F.lit(o[side]) for o in order]), F.col("k") + 1) for side in (1, 2))
            for r in counted.withColumn("upto", upto).groupBy("k").agg(F.min(F.when(F.col("upto") > first, F.col("v"))).alias("low"),
                                                                      F.min(F.when(F.col("upto") > last, F.col("v"))).alias("high")).collect():
                name, i, *_, at = order[r.k][0]
                out[name][i] = r.low + (at - int(at)) * (r.high - r.low)
        todo = [(name, i, n, whole[n].low, whole[n].high, at) for name, i, n, _, _, at in missed]
    return out
