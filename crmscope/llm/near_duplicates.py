"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Each of the ``PERMUTATIONS`` random orders of
all shingles gives two signature values, the set's smallest and its largest shingle, so a
signature of 100 values costs 50 hash evaluations per shingle. Two sets agree in any one
value with a probability equal to their Jaccard similarity. Bands of a few values each
propose candidates; a link counts once both whole sets confirm it.

Work grows with the documents, not with the pairs in a group:

1. Equal sets become one class, whatever their number of copies.
2. In each band bucket every class is compared with the bucket's head only, its most
   copied class. Confirmed links form components.
3. In buckets whose classes still lie in several components, all classes are compared,
   block by block, with one matrix product of set memberships per pair of blocks. Only
   links that join two components leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmscope.operators.components import connected_components
from crmscope.llm.words import Texts, find_words, mix, signed, span_hashes, text_slices, word_hashes
from crmscope.session import ensure_checkpoint_dir

PERMUTATIONS = 50
MISSED_LINKS = 1e-5
BLOCK_SHINGLES = 400_000
MATRIX_COLUMNS = 4096

_RANDOM = np.random.RandomState(7)
_FACTORS = _RANDOM.randint(1, 2**63 - 1, PERMUTATIONS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.randint(1, 2**63 - 1, PERMUTATIONS).astype(np.uint64)


def band_size(similarity: float) -> int:
    """Most values per band with which a pair at the threshold shares no band less often than ``MISSED_LINKS``."""
    fits = [r for r in range(1, 21) if (1 - similarity**r) ** (2 * PERMUTATIONS // r) <= MISSED_LINKS]
    return max(fits, default=1)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle, sorted. Fewer words than ``size`` are one shingle."""
    words = find_words(texts)
    hashes, counts, owners = word_hashes(texts, words, lower=True), words.counts(), words.owners()
    n = max(0, len(hashes) - size + 1)
    full = np.flatnonzero(owners[:n] == owners[size - 1:]) if n else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts = np.concatenate((full, words.bounds[short]))
    ends = np.concatenate((full + size, words.bounds[short + 1]))
    shingles, owner = span_hashes(hashes, starts, ends), np.concatenate((owners[full], short))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], shingles[new]


def _signatures(size: int, per_band: int):
    """For each text: its key, set size, 128-bit set fingerprint and one hash per band."""
    bands = 2 * PERMUTATIONS // per_band

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                owner, shingles = shingle_sets(texts, size)
                counts = np.bincount(owner, minlength=len(texts))
                filled = np.flatnonzero(counts)
                first = np.searchsorted(owner, filled)
                prints, hashes = np.zeros((len(texts), 2), np.uint64), np.zeros((len(filled), bands), np.uint64)
                if len(filled):
                    prints[filled, 0] = np.add.reduceat(mix(shingles), first)
                    prints[filled, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), first)
                    values = np.empty((2 * PERMUTATIONS, len(filled)), np.uint64)
                    for k in range(PERMUTATIONS):
                        ranked = shingles * _FACTORS[k] + _SHIFTS[k]
                        values[k] = np.minimum.reduceat(ranked, first)
                        values[PERMUTATIONS + k] = np.maximum.reduceat(ranked, first)
                    for b in range(bands):
                        band = np.full(len(filled), b + 1, np.uint64)
                        for row in values[b * per_band:(b + 1) * per_band]:
                            band = mix(band ^ row)
                        hashes[:, b] = band
                offsets = np.concatenate(([0], np.cumsum((counts > 0) * bands))).astype(np.int32)
                rows = slice(texts.first_row, texts.first_row + len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], pa.array(counts, pa.int64()),
                     pa.array([x.tobytes() for x in prints], pa.binary()),
                     pa.ListArray.from_arrays(offsets, signed(hashes.ravel()))],
                    ["id", "key", "n_shingles", "set", "bands"])
    return run


def _reaches(common: np.ndarray, total: np.ndarray, least: Fraction) -> np.ndarray:
    """Whether sets with ``common`` shared shingles and ``total`` in all reach the similarity."""
    return common * least.denominator >= (total - common) * least.numerator


def _confirm(size: int, least: Fraction):
    """The links among rows of two texts each, judged on their whole sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            side_by_side = pa.array(np.arange(2 * n).reshape(2, n).T.ravel())
            texts = pa.concat_arrays([batch.column(2), batch.column(3)]).take(side_by_side)
            sets = [(part.first_row + owner, shingles) for part in text_slices(texts)
                    for owner, shingles in [shingle_sets(part, size)]]
            pair = np.concatenate([np.zeros(0, np.int64), *(x for x, _ in sets)]) >> 1
            shingle = np.concatenate([np.zeros(0, np.uint64), *(x for _, x in sets)])
            total = np.bincount(pair, minlength=n)
            order = np.lexsort((shingle, pair))
            pair, shingle = pair[order], shingle[order]
            twice = (pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1])
            linked = pa.array(_reaches(np.bincount(pair[1:][twice], minlength=n), total, least))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(linked), batch.column(1).filter(linked)], ["a", "b"])
    return run


def _compare_blocks(size: int, least: Fraction):
    """One link for every two components that some pair of a bucket's two blocks joins."""
    def run(rows: pa.Table) -> pa.Table:
        sets = [(part.first_row + owner, shingles) for part in text_slices(rows["text"])
                for owner, shingles in [shingle_sets(part, size)]]
        owner, shingle = np.concatenate([x for x, _ in sets]), np.concatenate([x for _, x in sets])
        counts = np.bincount(owner, minlength=len(rows))
        _, shingle, uses = np.unique(shingle, return_inverse=True, return_counts=True)
        shared = uses > 1
        column = np.cumsum(shared) - 1
        owner, shingle = owner[shared[shingle]], column[shingle[shared[shingle]]]
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        block = rows["block"].to_numpy()
        left, right = np.flatnonzero(block == rows["low"][0].as_py()), np.flatnonzero(block == rows["high"][0].as_py())
        common = np.zeros((len(left), len(right)), np.float32)
        for begin in range(0, int(shared.sum()), MATRIX_COLUMNS):
            part = slice(*np.searchsorted(shingle, (begin, begin + MATRIX_COLUMNS)))
            member = np.zeros((len(rows), MATRIX_COLUMNS), np.float32)
            member[owner[part], shingle[part] - begin] = 1
            common += member[left] @ member[right].T
        component = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        i, j = np.nonzero(_reaches(common.astype(np.int64), counts[left][:, None] + counts[right], least))
        i, j = left[i], right[j]
        joins = component[i] != component[j]
        i, j = i[joins], j[joins]
        _, one = np.unique(np.minimum(component[i], component[j]) * len(rows) + np.maximum(component[i], component[j]),
                           return_index=True)
        return pa.table({"a": rows["set"].take(pa.array(i[one])), "b": rows["set"].take(pa.array(j[one]))})
    return run


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, similarity: str = "0.8") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity``.

    Words are compared with A-Z in lower case. ``similarity`` is decimal text, so that the
    threshold is exact. Returns one row per input row: ``id``, ``key`` (a hash of the row's id
    and text), ``n_shingles``, ``component`` (an opaque group key), ``component_id`` (the smallest
    id in the group) and ``kept`` (whether the row carries that id).

    A text with fewer words than a shingle is one shingle; a null or empty text has none and
    is linked with nothing. Repeated rows share all values. A null id never is the smallest,
    unless the group has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    least = Fraction(similarity)
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
                        F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    signatures = keyed.mapInArrow(
        _signatures(shingle_words, band_size(float(least))),
        f"id {id_type}, key long, n_shingles long, set binary, bands array<long>").checkpoint()
    classes = signatures.where("n_shingles > 0").groupBy("set").agg(
        F.count("*").alias("copies"), F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"),
        F.min("id").alias("id"), F.first("bands").alias("bands"))
    members = classes.select("set", "copies", "key", "n_shingles", F.explode("bands").alias("band"))
    heads = members.groupBy("band").agg(
        F.max(F.struct("copies", "set", "key")).alias("head"), F.count("*").alias("n")).where("n > 1")
    buckets = members.join(heads, "band").select("band", "set", "key", "n_shingles", "head").checkpoint()

    texts = keyed.select("key", "text")
    pairs = buckets.where("set <> head.set").select(
        "set", "key", F.col("head.set").alias("head_set"), F.col("head.key").alias("head_key")).distinct()
    links = (pairs.join(texts, "key")
             .join(texts.select(F.col("key").alias("head_key"), F.col("text").alias("head_text")), "head_key")
             .select("set", "head_set", "text", "head_text")
             .mapInArrow(_confirm(shingle_words, least), "a binary, b binary").checkpoint())
    links = links.union(_links_between_components(buckets, connected_components(links), texts, shingle_words, least))

    groups = connected_components(links).withColumnRenamed("node", "set")
    labelled = classes.select("set", "id").join(groups, "set", "left").select(
        "set", "id", F.coalesce("component", "set").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    found = labelled.select("set", "component").join(smallest, "component")
    alone = F.col("n_shingles") == 0
    return signatures.join(found, "set", "left").select(
        F.col("id").alias(id_col), "key", "n_shingles", "component",
        F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | F.col("id").eqNullSafe(F.col("component_id"))).alias("kept"))


def _links_between_components(buckets: DataFrame, groups: DataFrame, texts: DataFrame, size: int,
                              least: Fraction) -> DataFrame:
    """Links ``a``, ``b`` in buckets that the head's links left in several components."""
    rows = buckets.join(groups.withColumnRenamed("node", "set"), "set", "left").select(
        "band", "set", "key", "n_shingles", F.coalesce("component", "set").alias("component"))
    open_ = rows.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("band")
    # Blocks of a bucket hold whole texts, up to a total size, so each comparison fits in memory.
    before = Window.partitionBy("band").orderBy("set").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.join(open_, "band").withColumn(
        "block", F.floor(F.coalesce(F.sum(F.col("n_shingles") + 100).over(before), F.lit(0)) / BLOCK_SHINGLES))
    last = blocks.groupBy("band").agg(F.max("block").alias("last"))
    met = blocks.join(last, "band").join(texts, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
    return met.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "set", "component", "text") \
        .groupBy("band", "low", "high").applyInArrow(_compare_blocks(size, least), "a binary, b binary").checkpoint()
