"""Merkle manifest of a dataset: one digest for the whole, and a proof for every row.

Rows are leaves, numbered within their tree. Each level of a tree is one equijoin of its nodes with
themselves by computed sibling places, shifted within the run of nodes that share a parent; the
nodes in slot zero, which by then know their whole run, emit the parents. Keys are unique, so no
join has a hot key, and each level is a fraction of the one below. Proofs come from the same
joins: going down again, every node adds its siblings to what its parent has received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmscope.llm.storage import stored
from crmscope.operators.ordering import sequence_numbers


def text_digest(*parts: Column) -> Column:
    """SHA-256 (binary) of the parts joined without a separator."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_text(digest: Column) -> Column:
    """A digest as it enters the next one: lower-case hex."""
    return F.lower(F.hex(digest))


def row_digest(*fields: Column | str) -> Column:
    """Digest of a row: each field as its length in bytes, ``:`` and its value; a null is ``-``."""
    texts = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    return text_digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def sibling_place(place: Column, shift: int, fanout: int) -> Column:
    """The place of the node ``shift`` slots further in the same run, going round."""
    if fanout == 2:
        return place.bitwiseXOR(F.lit(1).cast("bigint"))
    slot = place % fanout
    return place - slot + (slot + shift) % fanout


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Adds ``before`` and ``after``: the siblings' digests to the left and right, in order, as one binary each."""
    paired = nodes
    for shift in range(1, fanout):
        other = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"_{shift}"))
        paired = paired.join(other, (F.col("tree") == F.col("_tree")) & (sibling_place(F.col("place"), shift, fanout) == F.col("_place")),
                             "left").drop("_tree", "_place")
    slot = F.col("place") % fanout
    none = F.lit(b"")
    right = [F.when(slot + s < fanout, F.col(f"_{s}")) for s in range(1, fanout)]
    left = [F.when(slot + s >= fanout, F.col(f"_{s}")) for s in range(1, fanout)]
    return paired.select(*nodes.columns, F.concat(*[F.coalesce(x, none) for x in left]).alias("before"),
                         F.concat(*[F.coalesce(x, none) for x in right]).alias("after"))


def grow_trees(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of all trees from their leaves up, and the top node of each tree with its ``level``.

    ``leaves``: ``tree``, ``place`` (from 0), ``size`` (leaves in the tree), ``digest``, ``row``. A level holds
    the nodes that have a parent, with their siblings; a tree that is down to one node is done.
    """
    left = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves.where("size > 1")
    tops = leaves.where("size = 1").withColumn("level", F.lit(0))
    while left > 1:
        level = stored(with_siblings(nodes, fanout), "tree-level")
        levels.append(level)
        parents = level.where(F.col("place") % fanout == 0).select(
            "tree", F.floor(F.col("place") / fanout).cast("bigint").alias("place"),
            F.ceil(F.col("size") / fanout).cast("bigint").alias("size"),
            text_digest(as_text(F.col("digest")), as_text(F.col("after"))).alias("digest"),
            F.lit(None).cast(leaves.schema["row"].dataType).alias("row"))
        nodes = parents.where("size > 1")
        tops = tops.union(parents.where("size = 1").withColumn("level", F.lit(len(levels))))
        left = -(-left // fanout)
    return levels, stored(tops, "tree-tops")


def walk_down(levels: Sequence[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``tree``, ``digest``, ``row``, ``subroot`` and ``path`` of every leaf: its siblings and those of the nodes
    above it, level by level, then the ``path`` that its tree's top had in ``tops``."""
    columns = ["tree", "place", "digest", "row", "subroot", "path"]
    known = tops.where(F.col("level") == len(levels)).select(*columns)
    for number in reversed(range(len(levels))):
        above = known.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "subroot", F.col("path").alias("_path"))
        own = F.array(F.struct("before", "after"))
        known = levels[number].join(above, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / fanout) == F.col("_place"))) \
            .withColumn("path", F.concat(own, "_path")).select(*columns) \
            .union(tops.where(F.col("level") == number).select(*columns))
    return known.drop("place")


def place_leaves(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Adds ``tree`` (a number for each distinct ``name``, null included), ``place`` and ``size``.

    A tree's number is the position of its first row in the global order, so that numbers ascend with
    the names: null first, then by UTF-8 bytes.
    """
    placed = sequence_numbers(rows, [F.col("name").asc_nulls_first(), *order], start=-1, name="position")
    trees = placed.groupBy("name").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    return placed.join(trees.withColumnRenamed("name", "_name"), F.col("name").eqNullSafe(F.col("_name"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), "size", "digest", "row")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; it differs from the true one if the leaf does."""
    return F.aggregate(path, leaf, lambda node, run: text_digest(as_text(run.before), as_text(node), as_text(run.after)))


def proof_text(path: Column) -> Column:
    """All siblings of a path as hex text, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(as_text(run.before), as_text(run.after))), "")


def dataset_manifest(docs: DataFrame, fields: Sequence[str], tree: str = "lang", order: str = "doc_id", fanout: int = 2,
                     keep: Sequence[Column] = ()) -> DataFrame:
    """Merkle trees over all rows: one tree for each value of ``tree``, and one over their roots.

    Leaves ascend by ``order`` (null first, ties by digest). Every ``fanout`` consecutive nodes become
    one digest, a last run of fewer too, until one is left. Roots of trees ascend by their value, null
    first, and become ``root`` in the same way.

    Returns one row for each input row: ``row`` (a struct of ``order`` and ``keep``), ``leaf``, ``subroot``, ``root``
    (binary) and ``path``, from which ``fold`` gets the root again. Equal rows are leaves of their own.
    A table of one row has its leaf as root, and an empty table gives no rows.
    """
    if fanout < 2:
        raise ValueError("fanout must be 2 or more")
    leaves = stored(docs.select(F.col(tree).alias("name"), F.struct(F.col(order), *keep).alias("row"), row_digest(*fields).alias("digest")), "leaves")
    levels, tops = grow_trees(place_leaves(leaves, [F.col(f"row.{order}").asc_nulls_first(), F.col("digest")]), fanout)
    subroots = tops.select(F.lit(0).alias("name"), "digest", F.struct("tree", "place", "level", "row").alias("row"))
    upper, top = grow_trees(place_leaves(subroots, [F.col("row.tree")]), fanout)
    found = top.select("digest").first()
    root = F.lit(bytes(found.digest) if found else None).cast("binary")
    no_path = F.array().cast("array<struct<before:binary,after:binary>>")
    inner = walk_down(upper, top.withColumn("subroot", F.col("digest")).withColumn("path", no_path), fanout)
    tops = stored(inner.select("row.*", "digest", F.col("digest").alias("subroot"), "path"), "tree-tops")
    return walk_down(levels, tops, fanout).select("row", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "path")
