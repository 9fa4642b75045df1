"""Exact nearest vectors by inner product, with vector-approximation files.

Each vector is also kept as a row of small cells, one byte per component, a fraction of its
size. A query first scans cells: they bound every score from both sides. A scan of some blocks
gives each query a score that its ``k`` best must reach, and the scan of all blocks keeps only
what can reach it. Exact vectors are then read in the order of their best possible score, and
only until no unread one can reach the ``k`` best.

Queries and vectors meet in blocks, as matrix products. Of equal vectors only the ``k + 1``
smallest ids can ever be in a result, so large groups of copies cost no more than small ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmscope.session import ensure_checkpoint_dir

LEVELS = 256
BLOCK_ROWS = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as cells: components cut into ``LEVELS`` steps between the block's extremes."""
    for batch in batches:
        sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            for at in range(0, len(rows), BLOCK_ROWS):
                part = rows.slice(at, BLOCK_ROWS)
                x = _matrix(part.column(2))
                low = x.min(axis=0)
                step = np.ceil((x.max(axis=0) - low + 1) / LEVELS)
                cells = ((x - low) // step).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(size)], pa.int32()), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([part.column(1).to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([y.tobytes()], pa.binary()) for y in (cells, low, step))],
                    ["size", "ids", "keys", "cells", "low", "step"])


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            for at in range(0, len(rows), BLOCK_ROWS // 4):
                part = rows.slice(at, BLOCK_ROWS // 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(size)], pa.int32()), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([part.column(1).to_pylist()], pa.list_(pa.int64())),
                     pa.array([_matrix(part.column(2)).tobytes()], pa.binary()),
                     pa.array([part.column(3).to_pylist()], pa.list_(pa.float64()))],
                    ["size", "query_ids", "query_keys", "queries", "least"])


def _scan_cells(k: int):
    """For each query the vectors of a block that may be among its ``k`` best, with both bounds.

    ``least`` is a score that the ``k`` best of a query are known to reach.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size, ids, keys, cells, low, step, query_ids, query_keys, queries, known = (x[row] for x in batch.columns)
                ids, keys, query_ids, query_keys, known = (x.values.to_numpy() for x in (ids, keys, query_ids, query_keys, known))
                read = lambda x, kind: np.frombuffer(x.as_buffer(), kind)
                width = read(step, np.float64)
                floor = read(low, np.float64) + read(cells, np.uint8).reshape(len(ids), -1) * width
                top = floor + width - 1
                q = read(queries, np.float64).reshape(len(query_ids), -1)
                up, down = np.maximum(q, 0), np.minimum(q, 0)
                best, worst = up @ top.T + down @ floor.T, up @ floor.T + down @ top.T
                own = query_ids[:, None] == ids
                best[own] = worst[own] = -np.inf
                n = min(k, len(ids))
                least = np.partition(worst, len(ids) - n, axis=1)[:, len(ids) - n]
                least = np.maximum(least, known)
                i, j = np.nonzero((best >= least[:, None]) & ~own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[i]), pa.array(query_keys[i]), pa.array(keys[j]), pa.array(best[i, j]), pa.array(worst[i, j])],
                    ["query_id", "query_key", "key", "best", "worst"])
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    Components are taken as floor(``scale`` * x). ``is_query`` picks the queries; every row with
    another id is a candidate. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer candidates has fewer rows.

    Rows with a null id, and vectors that are null, empty or hold a null, NaN or infinite component
    take no part. Vectors are compared with those of equal length. Exact repeats of a row count
    once. Scores are exact below 2^53.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    x = F.col(vector_col)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_col).cast("bigint").alias("id"), is_query.alias("is_query"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("x")) \
        .withColumn("key", F.xxhash64("id", "x")).dropDuplicates(["id", "key"]).checkpoint()
    queries = rows.where("is_query").select("id", "key", "x")
    copies = Window.partitionBy("x").orderBy("id")
    kept = rows.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).select("id", "key", "x").checkpoint()

    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = kept.mapInArrow(_pack_cells, "size int, ids array<long>, keys array<long>, cells binary, low binary, step binary") \
        .withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(spread))).checkpoint()

    def scan(blocks: DataFrame, asked: DataFrame) -> DataFrame:
        packed = asked.coalesce(1 + spread // 8).mapInArrow(
            _pack_queries, "size int, query_ids array<long>, query_keys array<long>, queries binary, least array<double>") \
            .withColumn("lane", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(spread - 1).cast("bigint"))))
        return blocks.join(packed, ["size", "lane"]).select(
            "size", "ids", "keys", "cells", "low", "step", "query_ids", "query_keys", "queries", "least").mapInArrow(
            _scan_cells(k), "query_id long, query_key long, key long, best double, worst double")

    # One block of each sqrt(blocks): the rows that both scans keep then grow least with the table.
    every = math.isqrt(cells.count()) + 1
    some = cells.where(F.pmod(F.xxhash64("ids", F.lit("first")), F.lit(every)) == 0)
    by_worst = Window.partitionBy("query_key").orderBy(F.desc("worst"))
    least = scan(some, queries.withColumn("least", F.lit(float("-inf")))).withColumn("n", F.row_number().over(by_worst)) \
        .where(F.col("n") == k).select(F.col("query_key").alias("key"), F.col("worst").alias("least"))
    bounds = scan(cells, queries.join(least, "key", "left").select(
        "id", "key", "x", F.coalesce("least", F.lit(float("-inf"))).alias("least"))).checkpoint()
    sure = bounds.withColumn("n", F.row_number().over(by_worst)).where(F.col("n") <= k) \
        .groupBy("query_key").agg(F.min("worst").alias("sure"), F.count("*").alias("n"))
    by_best = Window.partitionBy("query_key").orderBy(F.desc("best"), "key")
    possible = bounds.join(sure, "query_key").where((F.col("n") < k) | (F.col("best") >= F.col("sure"))).drop("n", "sure") \
        .withColumn("turn", F.row_number().over(by_best)).checkpoint()

    def read_exact(candidates: DataFrame) -> DataFrame:
        wanted = candidates.join(kept.select("key", "id", "x"), "key").join(
            queries.select(F.col("key").alias("query_key"), F.col("x").alias("q")), "query_key")
        product = F.aggregate(F.zip_with("q", "x", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return wanted.select("query_id", "query_key", F.col("id").alias("vec_id"), product.alias("score"))

    first = read_exact(possible.where(F.col("turn") <= 2 * k)).checkpoint()
    order = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    reached = first.withColumn("n", F.row_number().over(order)).where(F.col("n") == k).select("query_key", "score")
    rest = possible.where(F.col("turn") > 2 * k).join(reached, "query_key").where(F.col("best") >= F.col("score")).drop("score")
    return first.union(read_exact(rest)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.col("score").try_cast("bigint").alias("score"))
