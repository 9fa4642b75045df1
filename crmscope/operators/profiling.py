"""Column profiling: describe, distinct counts, value counts, null shares, skewness,
correlation, histograms, kernel density and box statistics.

Wide statistics are computed in one aggregate per table (Catalyst does not merge
separate actions). Per-column statistics that need a group per column (quantiles,
text modes) first unpivot to long ``(column_name, value)`` rows so that each column is
aggregated by its own task instead of the whole table going through one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType,
                 T.ByteType, T.DecimalType)


def numeric_columns(df: DataFrame, only_double: bool = False) -> list[str]:
    if only_double:
        return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def to_long(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot ``columns`` to ``(column_name, value)`` rows, nulls kept."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
        for c in columns])).alias("kv")).select("kv.column_name", "kv.value")


def _ordered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Order result rows by the column order of the source table."""
    pos = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return df.orderBy(F.element_at(pos, F.col("column_name")))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact linearly interpolated quartiles, max per column."""
    from crmscope.operators.ordering import exact_quantiles
    cols = list(columns or numeric_columns(df))
    long = to_long(df, cols, "double").where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = exact_quantiles(long, "column_name", "value", (0.25, 0.5, 0.75)).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(stats, "column_name", "left").join(qs, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75"),
        "max")
    return _ordered(out, cols)


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, distinct values, most frequent value (smallest on a tie) and its frequency."""
    cols = list(columns or string_columns(df))
    long = to_long(df, cols, "string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("top"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(per, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        F.col("top.v").alias("top"), (-F.col("top.neg")).cast("bigint").alias("freq"))
    return _ordered(out, cols)


def _distinct_value(c: str, dtype: T.DataType) -> Column:
    x = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are the same value
        return F.when(x == 0, F.lit(0.0)).otherwise(x)
    return x


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column, and the table row count."""
    fields = df.schema.fields
    aggs = [F.count_distinct(_distinct_value(f.name, f.dataType)).alias(f"d{i}")
            for i, f in enumerate(fields)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"d{i}").alias("distinct_values"))
        for i, f in enumerate(fields)])).alias("kv"), "rows") \
        .select("kv.column_name", "kv.distinct_values", "rows")


def null_profile(df: DataFrame) -> DataFrame:
    """Data type, null count, row count and null share of every column."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"n{i}").alias("null_count")) for i, f in enumerate(fields)])).alias("kv"),
        "rows").select("kv.column_name", "kv.data_type", "kv.null_count", "rows",
                       F.try_divide(F.col("kv.null_count"), F.col("rows")).alias("null_share"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and shares of each raw value (null included), ranked largest first per column."""
    long = to_long(df, columns, "string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    per_col = Window.partitionBy("column_name")
    ranked = counts.select(
        "column_name", "value", "rows",
        F.sum("rows").over(per_col).alias("_total"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).over(per_col).alias("_nn"),
        F.row_number().over(per_col.orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last()))
        .alias("rank"))
    return ranked.select(
        "column_name", "value", "rows",
        (F.col("rows") / F.col("_total")).alias("share"),
        F.when(F.col("value").isNotNull(), F.try_divide(F.col("rows"), F.col("_nn"))).alias("share_non_null"),
        F.col("rank").cast("int").alias("rank"))


def skewness_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-corrected sample skewness per column: sqrt(n(n-1))/(n-2) * m3 / m2^1.5.

    0 when the values are constant, null when fewer than 3 values.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.skewness(x).alias(f"g{i}"),
                 F.stddev_pop(x).alias(f"s{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        n = F.col(f"n{i}")
        g = F.when(n < 3, F.lit(None).cast("double")) \
            .when(F.col(f"s{i}") == 0, F.lit(0.0)) \
            .otherwise(F.col(f"g{i}") * F.sqrt(n * (n - 1)) / (n - 2))
        rows.append(F.struct(F.lit(c).alias("column_name"), n.alias("n"), g.alias("skewness")))
    return wide.select(F.explode(F.array(*rows)).alias("kv")).select("kv.*")


def correlation_pairs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (a before b), on rows where both are non-null."""
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{k}"), F.corr(xa, xb).alias(f"r{k}"),
                 F.stddev_pop(xa).alias(f"sa{k}"), F.stddev_pop(xb).alias(f"sb{k}")]
    wide = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        ok = (F.col(f"n{k}") >= 2) & (F.col(f"sa{k}") > 0) & (F.col(f"sb{k}") > 0)
        r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"r{k}"))))
        rows.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                             F.col(f"n{k}").cast("bigint").alias("n"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("kv")).select("kv.*")


def equal_width_bins(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``value`` among ``bins`` equal-width bins over [lo, hi]; the last holds hi.

    A constant range puts every value in bin 1.
    """
    width = (hi - lo) / F.lit(float(bins))
    b = F.floor((value - lo) / width).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(b, F.lit(1)), F.lit(bins)))


def histogram(values: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of a column: one row per bin, empty bins included.

    Two passes over the values: min/max (one row back to the driver) and the bin
    counts (a partial aggregate keyed by bin). A constant column uses [v - 0.5, v + 0.5].
    """
    spark = values.sparkSession
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    mn, mx = v.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if mn is None:
        return spark.createDataFrame([], schema)
    lo, hi = (mn - 0.5, mx + 0.5) if mn == mx else (mn, mx)
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    F.when(F.col("bin") == bins, F.lit(hi))
                    .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def kernel_density(values: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min - 3h to max + 3h.

    Bandwidth h = s * n^(-1/5) (s the sample standard deviation). The density at a
    grid point sums a kernel over all values: each value row generates its ``points``
    contributions (a fixed-size ``sequence``), and the per-point sums are partial
    aggregates, so the work spreads over the value partitions and only ``points`` rows
    are shuffled per partition. No rows when h is 0 or n < 2.
    """
    spark = values.sparkSession
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n, s, mn, mx = v.agg(F.count("v"), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    schema = "point int, x double, density double"
    if not n or n < 2 or not s:
        return spark.createDataFrame([], schema)
    h = s * n ** -0.2
    if h <= 0:
        return spark.createDataFrame([], schema)
    start, step = mn - 3 * h, (mx - mn + 6 * h) / (points - 1)
    pt = F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    x = F.lit(start) + (F.col("point") - 1) * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    dens = v.select("v", pt).groupBy("point").agg(F.sum(F.exp(-0.5 * z * z)).alias("k"))
    norm = 1.0 / (n * h * (2 * 3.141592653589793) ** 0.5)
    return dens.select(F.col("point").cast("int"), (F.lit(start) + (F.col("point") - 1) * F.lit(step)).alias("x"),
                       (F.col("k") * F.lit(norm)).alias("density")).orderBy("point")


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles (exact, linear interpolation), whiskers and outlier count per group.

    Whiskers are the most extreme values within 1.5 IQR of the quartiles. The quartiles
    are joined back to the values by group (one row per group), then one conditional
    aggregate finds whiskers and outliers.
    """
    from crmscope.operators.ordering import exact_quantiles
    v = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    q = exact_quantiles(v, "g", "v", (0.25, 0.5, 0.75))
    q = q.select("g", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                 F.col("q2").alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # The low whisker is the smallest value >= lo, so a value is outside the whiskers
    # exactly when it is outside [lo, hi]; one aggregate gives whiskers and outliers.
    w = v.join(q.select("g", lo.alias("lo"), hi.alias("hi")), "g").groupBy("g").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("outliers"))
    return q.join(w, "g").select(F.col("g").alias(group), "n", "q1", "median", "q3", "iqr",
                                 "whisker_low", "whisker_high", F.col("outliers").cast("bigint"))
