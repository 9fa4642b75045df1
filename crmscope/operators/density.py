"""DBSCAN (Ester et al., 1996) on a grid of cells, for low-dimensional points.

Cells have side ``eps / sqrt(d)``, so any two points of one cell are within ``eps``:

- core points: a cell holding at least ``min_points`` points makes all of them core
  without any distance test. A point of a sparser cell counts its neighbours cell by
  cell over the (2r+1)^d cells in reach: a cell whose box lies wholly within ``eps`` of
  the point adds its count, a cell wholly beyond adds nothing, and only cells that
  straddle the radius are compared point by point;
- clusters: core points of one cell are connected. Two cells are connected when two of
  their core points are within ``eps``, which a search by halves finds out: the tight boxes
  around both cells' core points are split until their distances decide, and one link ends
  the search of its two cells. A cluster is a connected component of the cell graph, and
  its id is its smallest core id;
- border points take the smallest cluster id among core points within ``eps``; the
  rest are noise (-1).

Distance tests of points are formed only for points of sparse cells and between boxes of
few points. A dense region costs one count per cell instead of all its pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmscope.operators.components import connected_components
from crmscope.session import ensure_checkpoint_dir

# Two boxes with at most this many pairs of points are compared point by point.
FEW_PAIRS = 1024
# Boxes of this depth are compared point by point whatever they hold: their sides are near the precision of a double.
DEEPEST = 40


def _offsets(d: int, reach: int):
    return [o for o in itertools.product(range(-reach, reach + 1), repeat=d)]


def _box_dist(p_cols, cell_cols, side: float):
    """(min, max) Euclidean distance from point p to the box of a cell."""
    mins, maxs = [], []
    for p, c in zip(p_cols, cell_cols):
        lo = c * F.lit(side)
        hi = (c + 1) * F.lit(side)
        mins.append(F.greatest(lo - p, F.lit(0.0), p - hi))
        maxs.append(F.greatest(F.abs(p - lo), F.abs(p - hi)))
    return (F.sqrt(sum(m * m for m in mins)), F.sqrt(sum(m * m for m in maxs)))


def _dist(a_cols, b_cols):
    return F.sqrt(sum((a - b) * (a - b) for a, b in zip(a_cols, b_cols)))


def _linked_cells(core: DataFrame, cells: DataFrame, d: int, eps: float) -> DataFrame:
    """Keys ``a`` and ``b`` of each two cells that hold core points within ``eps`` of each other.

    All open pairs of boxes are halved together, one level per pass. A pair of boxes is settled by the
    distances of their corners, or linked by two sample points; boxes of few points are compared in full.
    """
    side = eps / math.sqrt(d)
    axes = range(d)

    def box(level):
        return F.concat_ws(",", *[F.floor(F.col(f"_x{i}") / side * 2.0 ** level).cast("long") for i in axes])

    ahead = [o for o in _offsets(d, math.ceil(math.sqrt(d))) if o > (0,) * d]
    cell_key = F.concat_ws(",", *[F.col(f"_c{i}") for i in axes])
    pairs = cells.select("*", F.explode(F.array(*[F.array(*map(F.lit, o)) for o in ahead])).alias("_o")).select(
        cell_key.alias("a"), F.concat_ws(",", *[F.col(f"_c{i}") + F.col("_o")[i] for i in axes]).alias("b"))
    pairs = pairs.join(cells.select(cell_key.alias("b")), "b")
    open_ = pairs.select("a", "b", F.col("a").alias("a_box"), F.col("b").alias("b_box")).checkpoint(eager=True)
    links = None
    for level in range(DEEPEST + 1):
        searched = open_.select(F.col("a_box").alias("parent")).union(open_.select("b_box")).distinct()
        points = core.select(box(max(level - 1, 0)).alias("parent"), box(level).alias("box"), *[f"_x{i}" for i in axes]) \
            .join(searched, "parent", "left_semi")
        point = F.array(*[F.col(f"_x{i}") for i in axes])
        boxes = points.groupBy("parent", "box").agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.min(f"_x{i}") for i in axes]).alias("low"),
            F.array(*[F.max(f"_x{i}") for i in axes]).alias("high"), F.min(point).alias("one"))

        def side_of(name):
            return boxes.select(F.col("parent").alias(f"{name}_box"), F.struct("box", "n", "low", "high", "one").alias(name + "_part"))

        a, b = F.col("a_part"), F.col("b_part")
        nearest = F.sqrt(sum(F.pow(F.greatest(a.low[i] - b.high[i], b.low[i] - a.high[i], F.lit(0.0)), F.lit(2)) for i in axes))
        furthest = F.sqrt(sum(F.pow(F.greatest(a.high[i] - b.low[i], b.high[i] - a.low[i]), F.lit(2)) for i in axes))
        met = open_.join(side_of("a"), "a_box").join(side_of("b"), "b_box").where(nearest <= eps).select(
            "a", "b", a.box.alias("a_box"), b.box.alias("b_box"), (a.n * b.n).alias("pairs"),
            ((furthest <= eps) | (_dist([a.one[i] for i in axes], [b.one[i] for i in axes]) <= eps)).alias("linked")).checkpoint(eager=True)
        found = met.where("linked").select("a", "b").distinct()
        rest = met.join(found, ["a", "b"], "left_anti")
        few = F.lit(level == DEEPEST) | (F.col("pairs") <= FEW_PAIRS)
        compared = rest.where(few).join(points.select(F.col("box").alias("a_box"), point.alias("p")), "a_box") \
            .join(points.select(F.col("box").alias("b_box"), point.alias("q")), "b_box") \
            .where(_dist([F.col("p")[i] for i in axes], [F.col("q")[i] for i in axes]) <= eps).select("a", "b").distinct()
        found = found.union(compared).checkpoint(eager=True)
        links = found if links is None else links.union(found)
        open_ = rest.where(~few).join(found, ["a", "b"], "left_anti").select("a", "b", "a_box", "b_box").checkpoint(eager=True)
        if open_.isEmpty():
            break
    return links


def dbscan(points: DataFrame, key: str, coords: Sequence[str], eps: float = 0.5,
           min_points: int = 10) -> DataFrame:
    """``key``, ``is_core``, ``cluster_id`` for every point (null coordinates are not allowed)."""
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    d = len(coords)
    side = eps / math.sqrt(d)
    reach = math.ceil(math.sqrt(d))
    cells = [f"_c{i}" for i in range(d)]
    pts = points.select(F.col(key), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(coords)])
    pts = pts.select("*", *[F.floor(F.col(f"_x{i}") / side).cast("long").alias(cells[i]) for i in range(d)])
    pts = pts.checkpoint(eager=True)
    xs = [F.col(f"_x{i}") for i in range(d)]
    counts = pts.groupBy(*cells).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    offs = F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in _offsets(d, reach)])).alias("_o")

    def around(df):
        """Rows of df repeated for every cell in reach, with that cell's coordinates as _t*."""
        e = df.select("*", offs)
        return e.select(*df.columns, *[(F.col(cells[i]) + F.col("_o")[i]).alias(f"_t{i}") for i in range(d)])

    tcells = [f"_t{i}" for i in range(d)]
    tcols = [F.col(t) for t in tcells]
    cnt_t = counts.select(*[F.col(c).alias(t) for c, t in zip(cells, tcells)], F.col("_n").alias("_tn"))

    # ---- core points
    dense = pts.join(counts, cells).where(F.col("_n") >= min_points).select(key)
    sparse = pts.join(counts, cells).where(F.col("_n") < min_points).drop("_n")
    near = around(sparse).join(cnt_t, tcells)
    mn, mx = _box_dist(xs, tcols, side)
    near = near.select("*", mn.alias("_min"), mx.alias("_max")).where(F.col("_min") <= eps)
    whole = near.where(F.col("_max") <= eps).groupBy(key).agg(F.sum("_tn").alias("_k"))
    part = near.where(F.col("_max") > eps).select(key, *xs, *tcols)
    other = pts.select(F.col(key).alias("_o_key"), *[F.col(f"_x{i}").alias(f"_y{i}") for i in range(d)],
                       *[F.col(c).alias(t) for c, t in zip(cells, tcells)])
    ys = [F.col(f"_y{i}") for i in range(d)]
    pair_k = part.join(other, tcells).where(_dist(xs, ys) <= eps).groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    sparse_core = whole.unionByName(pair_k).groupBy(key).agg(F.sum("_k").alias("_k")) \
        .where(F.col("_k") >= min_points).select(key)
    core_ids = dense.unionByName(sparse_core).withColumn("_core", F.lit(True)).checkpoint(eager=True)
    pts = pts.join(core_ids, key, "left").withColumn("_core", F.coalesce("_core", F.lit(False))).checkpoint(eager=True)

    # ---- cell graph of core points
    core = pts.where("_core")
    cell_label = core.groupBy(*cells).agg(F.min(key).alias("_label")).checkpoint(eager=True)
    edges = _linked_cells(core, cell_label.select(*cells), d, eps)
    src = F.concat_ws(",", *[F.col(c) for c in cells])
    components = connected_components(edges)
    labels = cell_label.select(src.alias("cell"), "_label").join(components, F.col("cell") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "cell")).checkpoint(eager=True)
    lowest = labels.groupBy("component").agg(F.min("_label").alias("_label"))
    labels = labels.drop("_label").join(lowest, "component").select("cell", "_label").checkpoint(eager=True)

    # ---- assign clusters
    cell_key = F.concat_ws(",", *[F.col(c) for c in cells])
    core_lab = pts.where("_core").select(key, cell_key.alias("cell")).join(labels, "cell") \
        .select(key, F.col("_label").alias("cluster_id"))
    border = pts.where(~F.col("_core"))
    lab_t = labels.select(F.col("cell").alias("_tcell"), F.col("_label").alias("_tl"))
    nb = around(border).withColumn("_tcell", F.concat_ws(",", *tcols)).join(lab_t, "_tcell")
    mn, mx = _box_dist(xs, tcols, side)
    nb = nb.select("*", mn.alias("_min"), mx.alias("_max")).where(F.col("_min") <= eps)
    whole_b = nb.where(F.col("_max") <= eps).select(key, F.col("_tl").alias("_cl"))
    core_pts_t = pts.where("_core").select(*[F.col(f"_x{i}").alias(f"_y{i}") for i in range(d)],
                                           *[F.col(c).alias(t) for c, t in zip(cells, tcells)])
    part_b = nb.where(F.col("_max") > eps).select(key, *xs, *tcols, "_tl").join(core_pts_t, tcells) \
        .where(_dist(xs, ys) <= eps).select(key, F.col("_tl").alias("_cl"))
    border_lab = whole_b.unionByName(part_b).groupBy(key).agg(F.min("_cl").alias("cluster_id"))
    out = pts.select(key, F.col("_core").alias("is_core")) \
        .join(core_lab.unionByName(border_lab), key, "left")
    return out.select(key, "is_core", F.coalesce(F.col("cluster_id"), F.lit(-1)).cast("bigint").alias("cluster_id"))


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Customers and core customers per cluster id, noise (-1) included."""
    return labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("customers"),
                                            F.count_if("is_core").alias("core_customers")).orderBy("cluster_id")
