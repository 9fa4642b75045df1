"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. With a target of 1.4 times its size, every document
of the source is taken once for certain, and words worth 0.4 of the source come from one more copy
of some. Longer documents have a better chance of it, as the square root of their size: they say
more, but don't crowd out the short ones. Documents are ranked by random odds divided by inclusion
odds: Pareto order sampling. The lowest ranks are taken until the words wanted are reached,
which gives a sample of fixed size instead of a random one.

Running totals along the ranks are built from slots of about a thousand documents, so that the
largest source is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmscope.operators.ordering import sequence_numbers
from crmscope.session import ensure_checkpoint_dir

SLOT_DOCUMENTS = 1000
FILL_PASSES = 4
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``spread`` (sum of sizes to the power 1.5), ``n_docs`` and ``target`` for rows of ``source``, ``size``.

    Sources in code point order, null last, take the ``weights`` in turn. Targets add up to
    ``share`` times all sizes. A target over ``most`` times its source's size stops there, and the
    rest is shared again by weight.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"),
                                       F.sum(F.floor(F.pow("size", F.lit(1.5))).cast("bigint")).alias("spread"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("seq_id") % len(weights) + 1).cast("int"))
    sums = sequence_numbers(sums, [F.col("source").asc_nulls_last()], start=-1).select(
        "source", "source_size", "spread", "n_docs", turn.alias("weight")).checkpoint()
    wanted = share * (sums.agg(F.sum("source_size")).first()[0] or 0)
    full = F.col("source_size") * float(most)
    level = 0.0
    while True:
        stopped = full <= F.col("weight") * level
        held, open_weight = sums.agg(F.sum(F.when(stopped, full).otherwise(0.0)),
                                     F.sum(F.when(stopped, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight or (wanted - held) / open_weight <= level:
            return sums.select("source", "source_size", "spread", "n_docs", F.least(full, F.col("weight") * level).alias("target"))
        level = (wanted - held) / open_weight


def _fill(docs: DataFrame) -> DataFrame:
    """Take one more copy of the lowest ranks that fit into each source's ``room``."""
    fits = ~F.col("extra") & (F.col("size") > 0) & (F.col("size") <= F.col("room"))
    # Ranks are relative to the source's overall odds, so rank / (1 + rank) is spread evenly between 0 and 1.
    slot = F.floor(F.col("rank") / (1 + F.col("rank")) * F.ceil(F.col("n_docs") / SLOT_DOCUMENTS))
    docs = docs.withColumn("slot", slot).withColumn("offered", F.when(fits, F.col("size")).otherwise(0))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = docs.groupBy("source", "slot").agg(F.sum("offered").alias("offered")).select(
        F.col("source").alias("s"), F.col("slot").alias("k"), F.coalesce(F.sum("offered").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "slot").orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, 0)
    taken = (F.col("offered") > 0) & (F.col("before") + F.sum("offered").over(within) <= F.col("room"))
    docs = docs.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("slot") == F.col("k"))) \
        .withColumn("new", taken).withColumn("extra", F.col("extra") | F.col("new")).drop("s", "k", "before").checkpoint()
    used = docs.groupBy("source").agg(F.sum(F.when(F.col("new"), F.col("size")).otherwise(0)).alias("used"))
    return docs.join(used.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))) \
        .withColumn("room", F.col("room") - F.col("used")).drop("s", "used", "new", "slot", "offered")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: int = 2,
                seed: int = 0, size: Column | None = None) -> DataFrame:
    """How often a weighted mix of sources takes each document.

    Returns one row per input row: the id column, ``key`` (a hash of the row's id and text), ``size``
    (words, or the given ``size`` expression), ``source``, ``source_size``, ``target`` (words wanted from
    the source), ``copies`` (0 to ``most_copies``) and ``taken`` (``copies`` times ``size``).

    After the first sample the room left is filled in further passes with documents that fit, so
    a source misses its target by less than a document. Null texts have size 0; documents of
    size 0 get the certain copies only. A null source is a source of its own. Repeated rows are
    sampled one by one. The same input and ``seed`` give the same copies.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = F.coalesce(size if size is not None else F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select(F.col(id_col), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
                        F.col(source_col).alias("source"), words.alias("size")).checkpoint()
    targets = source_targets(sized, weights, share, most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The chance of one more copy: over all words of the source, and for a document by its size.
    overall = F.col("ratio") - F.col("certain")
    own = F.least(overall * F.sqrt(F.greatest("size", F.lit(1))) * F.col("source_size") / F.col("spread"), F.lit(0.999))
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("key")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    ranked = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s") \
        .withColumn("ratio", ratio).withColumn("certain", F.floor("ratio")) \
        .withColumn("rank", u / (1 - u) * F.when(overall > 0, overall / (1 - overall) / (own / (1 - own))).otherwise(1.0)) \
        .withColumn("room", F.col("target") - F.col("certain") * F.col("source_size")) \
        .withColumn("extra", F.lit(False))
    for _ in range(FILL_PASSES):
        ranked = _fill(ranked)
    copies = F.col("certain") + F.col("extra").cast("int")
    return ranked.select(F.col(id_col), "key", "size", "source", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))
