"""Fitted preprocessing: imputation, skew reduction, outlier caps, ordinal, label and
one-hot encoding, and standard scaling.

Each step has a ``fit_*`` that computes its statistics for all columns in one
aggregate (a single row comes back to the driver, its size fixed by the column count)
and an ``apply`` that is a single projection, so statistics fitted on one frame (the
training rows) apply unchanged to another (test rows, new customers).
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.functions.columns import tidy_title
from crmscope.operators.ordering import column_quantiles


def _row(df: DataFrame, aggs) -> dict:
    r = df.agg(*aggs).first()
    return r.asDict() if r is not None else {}


# ---------------------------------------------------------------- imputation

@dataclass
class Imputer:
    """Median fill for numeric columns, mode fill for text columns."""

    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c in self.medians and self.medians[c] is not None:
                out.append(F.coalesce(F.col(c).cast("double"), F.lit(float(self.medians[c]))).alias(c))
            elif c in self.medians:
                out.append(F.col(c).cast("double").alias(c))
            elif c in self.modes:
                out.append(F.coalesce(F.col(c), F.lit(self.modes[c])).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def fit_imputer(df: DataFrame, numeric=(), text=(), unknown: str = "Unknown") -> Imputer:
    """Exact medians (mean of the two middle values for an even count) and modes (smallest
    value on a tie; ``unknown`` when a column is all null)."""
    aggs = [F.mode(F.col(c), True).alias(f"t_{i}") for i, c in enumerate(text)]
    r = _row(df, aggs) if aggs else {}
    med = column_quantiles(df, {c: F.col(c) for c in numeric}, (0.5,))
    med = {c: (med[c][0] if c in med else None) for c in numeric}
    mod = {c: (r.get(f"t_{i}") if r.get(f"t_{i}") is not None else unknown) for i, c in enumerate(text)}
    return Imputer(med, mod)


def tidy_text(df: DataFrame, columns) -> DataFrame:
    return df.select(*[tidy_title(c).alias(c) if c in columns else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- skew and caps

@dataclass
class SkewCaps:
    """Per feature: the transform chosen from its skewness, then clamp bounds."""

    transforms: dict = field(default_factory=dict)   # feature -> 'log1p' | 'sqrt' | 'none'
    skewness: dict = field(default_factory=dict)
    bounds: dict = field(default_factory=dict)       # feature -> (low, high) on transformed values

    def transform_col(self, c):
        t = self.transforms.get(c, "none")
        x = F.col(c).cast("double")
        if t == "log1p":
            return F.log1p(x)
        if t == "sqrt":
            return F.sqrt(x)
        return x

    def apply(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c in self.transforms:
                x = self.transform_col(c)
                lo, hi = self.bounds.get(c, (None, None))
                if lo is not None and hi is not None:
                    x = F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
                out.append(x.alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    def to_rows(self):
        return [(c, self.skewness.get(c), self.transforms[c], *self.bounds.get(c, (None, None)))
                for c in self.transforms]


def fit_skew_caps(df: DataFrame, features, skew_log: float = 1.0, skew_sqrt: float = 0.5,
                  iqr_factor: float = 1.5) -> SkewCaps:
    """Choose log1p (skew > 1) or sqrt (skew > 0.5) per feature, skipping a transform whose
    domain the feature's minimum leaves; then fit [Q1 - 1.5 IQR, Q3 + 1.5 IQR] on the
    transformed values. Two aggregates in total, whatever the feature count."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.skewness(x).alias(f"g{i}"),
                 F.stddev_pop(x).alias(f"s{i}"), F.min(x).alias(f"mn{i}")]
    r = _row(df, aggs)
    transforms, skews = {}, {}
    for i, c in enumerate(features):
        n, g, s, mn = r[f"n{i}"], r[f"g{i}"], r[f"s{i}"], r[f"mn{i}"]
        if n is None or n < 3:
            sk = None
        elif s == 0 or g is None:
            sk = 0.0
        else:
            sk = g * ((n * (n - 1)) ** 0.5) / (n - 2)
        skews[c] = sk
        t = "none"
        if sk is not None and sk > skew_log:
            t = "log1p" if mn is not None and mn > -1 else "none"
        elif sk is not None and sk > skew_sqrt:
            t = "sqrt" if mn is not None and mn >= 0 else "none"
        transforms[c] = t
    fitted = SkewCaps(transforms, skews, {})
    q = column_quantiles(df, {c: fitted.transform_col(c) for c in features}, (0.25, 0.75))
    for i, c in enumerate(features):
        qs = q.get(c)
        if qs is None or qs[0] is None:
            fitted.bounds[c] = (None, None)
            continue
        q1, q3 = qs
        iqr = q3 - q1
        fitted.bounds[c] = (q1 - iqr_factor * iqr, q3 + iqr_factor * iqr)
    return fitted


# ---------------------------------------------------------------- encoders

@dataclass
class LevelIndex:
    """Sorted distinct levels per nominal column (code = position)."""

    levels: dict = field(default_factory=dict)

    def label_encode(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c in self.levels:
                m = F.create_map(*[x for i, v in enumerate(self.levels[c]) for x in (F.lit(v), F.lit(i))])
                out.append(F.try_element_at(m, F.col(c)).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    def dummy_names(self, drop_first: bool = True) -> dict:
        """``(column, level) -> <col>_<level>`` names, lower-cased with non-alphanumerics
        as ``_`` and made unique (Spark resolves column names ignoring case)."""
        names, seen = {}, set()
        for c, lv in self.levels.items():
            for v in (lv[1:] if drop_first else lv):
                base = re.sub(r"[^0-9a-z]+", "_", f"{c}_{v}".lower()).strip("_")
                name, i = base, 2
                while name in seen:
                    name, i = f"{base}_{i}", i + 1
                seen.add(name)
                names[(c, v)] = name
        return names

    def one_hot(self, df: DataFrame, drop_first: bool = True) -> DataFrame:
        """0/1 column per level, the first level dropped; a null is all zeros."""
        out = [F.col(c) for c in df.columns if c not in self.levels]
        for (c, v), name in self.dummy_names(drop_first).items():
            out.append(F.when(F.col(c) == F.lit(v), 1).otherwise(0).alias(name))
        return df.select(*out)


def fit_levels(df: DataFrame, columns, max_levels: int = 1000) -> LevelIndex:
    """Distinct non-null levels per column, in code-point order.

    The level lists come back to the driver, so each is bounded: a column with more
    than ``max_levels`` distinct values is an identifier, not a nominal feature, and
    is rejected instead of being one-hot encoded.
    """
    from crmscope.operators.profiling import to_long
    long = to_long(df, columns, "string").where(F.col("value").isNotNull()).distinct()
    counts = {r.column_name: r.n for r in long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    too_many = [c for c, n in counts.items() if n > max_levels]
    if too_many:
        raise ValueError(f"columns with more than {max_levels} levels: {too_many}")
    levels = {c: [] for c in columns}
    for r in long.orderBy("column_name", "value").collect():
        levels[r.column_name].append(r.value)
    return LevelIndex(levels)


def level_table(df: DataFrame, columns) -> DataFrame:
    """``column_name``, ``level`` and ``code`` (from 0, in code-point order) of every distinct non-null value.

    The table stays distributed, so a column may have any number of levels.
    """
    from crmscope.operators.ordering import sequence_numbers
    from crmscope.operators.profiling import to_long
    long = to_long(df, columns, "string").where(F.col("value").isNotNull()).select("column_name", F.col("value").alias("level")).distinct()
    placed = sequence_numbers(long, [F.col("column_name"), F.col("level")], name="place")
    first = placed.groupBy("column_name").agg(F.min("place").alias("first"))  # a row per column
    return placed.join(F.broadcast(first), "column_name").select("column_name", "level", (F.col("place") - F.col("first")).cast("int").alias("code"))


def one_hot_vectors(df: DataFrame, levels: DataFrame, columns, name: str = "features") -> tuple[DataFrame, DataFrame]:
    """``df`` with a sparse 0/1 vector of the ``columns``, and the vector position of each level of ``level_table``.

    The first level of a column has no position; it, a null and a value without a level are all zeros. A column
    with fewer than two levels takes no part. Codes come by joins, so neither a task nor a plan holds all levels.
    """
    sizes = {r.column_name: r.n for r in levels.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    used = [c for c in columns if sizes.get(c, 0) > 1]
    out, at, starts = df, 0, {}
    for i, c in enumerate(used):
        table = levels.where(F.col("column_name") == c).select(F.col("level").alias(f"_level{i}"), F.col("code").alias(f"_code{i}"))
        # The encoder leaves out the last category, which stands for the first level and for unknown values.
        index = F.when(F.col(f"_code{i}") > 0, F.col(f"_code{i}") - 1).otherwise(sizes[c] - 1)
        out = out.join(table, F.col(c).cast("string") == F.col(f"_level{i}"), "left") \
            .withColumn(f"_code{i}", index.cast("double")).drop(f"_level{i}")
        starts[c] = at
        at += sizes[c] - 1
    codes, hot = [f"_code{i}" for i in range(len(used))], [f"_hot{i}" for i in range(len(used))]
    if used:
        highest = df.sparkSession.createDataFrame([tuple(float(sizes[c] - 1) for c in used)], codes)
        out = OneHotEncoder(inputCols=codes, outputCols=hot).fit(highest).transform(out)
    out = VectorAssembler(inputCols=hot, outputCol=name).transform(out).drop(*codes, *hot)
    start = F.coalesce(*[F.when(F.col("column_name") == c, n) for c, n in starts.items()], F.lit(None).cast("int"))
    return out, levels.withColumn("position", F.when(F.col("code") > 0, start + F.col("code") - 1))


@dataclass
class Scaler:
    """(x - mean) / population sd per column; a constant column maps to 0."""

    means: dict = field(default_factory=dict)
    sds: dict = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c in self.means:
                m, s = self.means[c], self.sds[c]
                x = F.col(c).cast("double")
                if m is None:
                    out.append(x.alias(c))
                elif not s:
                    out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
                else:
                    out.append(((x - F.lit(m)) / F.lit(s)).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    def to_rows(self):
        return [(c, self.means[c], self.sds[c]) for c in self.means]


def fit_scaler(df: DataFrame, columns) -> Scaler:
    r = _row(df, [a for i, c in enumerate(columns) for a in
                  (F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                   F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}"))])
    return Scaler({c: r[f"m{i}"] for i, c in enumerate(columns)},
                  {c: r[f"s{i}"] for i, c in enumerate(columns)})
