"""Removal of passages that repeat anywhere in a corpus, by De Bruijn compaction.

Every window of ``length`` consecutive words is an edge of a De Bruijn graph: it leads from
its first ``length - 1`` words to its last ``length - 1``. A word goes if some edge over it
occurs at two or more places.

One row per edge would be several times the corpus, so edges travel as paths. Each window
is led by its anchor, the word group in it with the smallest hash; neighbouring windows
with the same anchor form a path, one row for about a dozen edges. Equal passages have
equal anchors and, but for their two ends, equal paths. Then:

1. Count anchors. A window whose anchor occurs once occurs once: most rows end here.
2. Count whole paths. A path found twice does not branch between its copies, so all its
   edges repeat, and it stays one row.
3. Where paths branch (equal anchor, other words around it), compare edge by edge. The
   words come from the source coordinates (text and word position) of one copy.
4. Join the repeated paths and edges back to the texts by their source coordinates.

No step gathers an anchor's or a passage's rows in one task: counts are combined before
the shuffle, and joins have one row per key on one side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmscope.llm.storage import stored
from crmscope.llm.words import (Texts, Words, find_words, join_words, signed, span_hashes, text_slices,
                                word_hashes)

ANCHOR_WORDS = 12


def _leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest of each ``width`` consecutive values, the first of equal ones."""
    at, span = np.arange(len(values)), 1
    low = values
    while span < width:
        step = min(span, width - span)
        right = low[step:] < low[:-step]
        at = np.where(right, at[step:], at[:-step])
        low = np.where(right, low[step:], low[:-step])
        span += step
    return at


def find_paths(hashes: np.ndarray, words: Words, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor: ``anchor`` and ``path`` (hash of all words
    of the run), ``text``, ``start`` (word position in the text) and ``edges`` (windows)."""
    size = min(ANCHOR_WORDS, length)
    n = len(hashes) - length + 1
    if n < 1:
        return {k: np.zeros(0, np.int64) for k in ("anchor", "path", "text", "start", "edges")}
    places = np.arange(len(hashes) - size + 1)
    anchors = span_hashes(hashes, places, places + size)
    at = _leftmost_smallest(anchors, length - size + 1)
    owners = words.owners()
    windows = np.flatnonzero(owners[:n] == owners[length - 1:])
    at = at[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)
    first = np.flatnonzero(new)
    edges = np.diff(np.append(first, len(windows)))
    begin = windows[first]
    text = owners[begin]
    return {"anchor": signed(anchors[at[first]]), "path": signed(span_hashes(hashes, begin, begin + edges + length - 1)),
            "text": text, "start": begin - words.bounds[text], "edges": edges}


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                yield pa.RecordBatch.from_pydict({"anchor": find_paths(word_hashes(texts, words), words, length)["anchor"]})
    return run


def _paths(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                found = find_paths(word_hashes(texts, words), words, length)
                yield pa.RecordBatch.from_pydict({
                    "anchor": found["anchor"], "path": found["path"], "key": keys[texts.first_row + found["text"]],
                    "start": found["start"].astype(np.int32), "edges": found["edges"].astype(np.int32)})
    return run


def _branching_edges(length: int):
    """The windows of the paths listed with each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                hashes = word_hashes(texts, words)
                listed = batch.column(2).slice(texts.first_row, len(texts))
                text = np.repeat(np.arange(len(texts)), listed.value_lengths().to_numpy(zero_copy_only=False))
                anchor, start, edges, copies = (x.to_numpy(zero_copy_only=False) for x in listed.flatten().flatten())
                within = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
                place = np.repeat(start, edges) + within
                at = np.repeat(words.bounds[text], edges) + place
                yield pa.RecordBatch.from_pydict({
                    "anchor": np.repeat(anchor, edges), "edge": signed(span_hashes(hashes, at, at + length)),
                    "copies": np.repeat(copies, edges), "key": keys[texts.first_row + np.repeat(text, edges)],
                    "start": place.astype(np.int32)})
    return run


def repeated_spans(rows: DataFrame, text_col: str, length: int) -> DataFrame:
    """``key``, ``spans`` (start and number of repeated windows) for rows of ``key``, ``doc``."""
    texts = rows.select("key", F.col("doc")[text_col].alias("text"))
    # Stored, so that the join below has no aggregate in its tasks: Spark can then split a very common anchor.
    anchors = stored(texts.mapInArrow(_anchors(length), "anchor long").groupBy("anchor").count()
                     .where("count > 1").select("anchor"), "shared-anchors")
    shared = stored(texts.mapInArrow(_paths(length), "anchor long, path long, key long, start int, edges int")
                    .join(anchors, "anchor", "left_semi"), "shared-paths")
    paths = stored(shared.groupBy("anchor", "path").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "edges")).alias("at")), "distinct-paths")
    whole = shared.join(paths.where("copies > 1").select("anchor", "path"), ["anchor", "path"], "left_semi")

    branching = paths.join(paths.where("copies = 1").select("anchor").distinct(), "anchor", "left_semi")
    listed = branching.groupBy(F.col("at.key").alias("key")).agg(F.collect_list(F.struct(
        "anchor", "at.start", "at.edges", F.least("copies", F.lit(2)).alias("copies"))).alias("paths"))
    # The edges are not stored, so that this join and the last one can use one shuffle of the texts.
    edges = rows.join(listed, "key").select("key", F.col("doc")[text_col].alias("text"), "paths").mapInArrow(
        _branching_edges(length), "anchor long, edge long, copies long, key long, start int")
    repeated = edges.groupBy("anchor", "edge").agg(F.sum("copies").alias("copies")).where("copies > 1")
    single = edges.where("copies = 1").join(repeated.select("anchor", "edge"), ["anchor", "edge"], "left_semi")

    spans = whole.select("key", "start", "edges").unionByName(single.select("key", "start", F.lit(1).alias("edges")))
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "edges")).alias("spans"))


def _covered(words: Words, spans: pa.Array, length: int) -> np.ndarray:
    """Whether each word lies in a listed run of windows."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    if spans.null_count < len(spans):
        text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        start, edges = (x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
        begin = words.bounds[text] + start
        np.add.at(change, begin, 1)
        np.add.at(change, begin + edges + length - 1, -1)
    return np.cumsum(change[:-1]) > 0


def cut_words(texts: Texts, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts as they stand, but for the words ``gone`` and the white space from each to the next word."""
    ends = words.ends.copy()
    owners = words.owners()
    follows = np.flatnonzero(owners[1:] == owners[:-1])
    ends[follows] = words.starts[follows + 1]
    change = np.zeros(len(texts.data) + 1, np.int8)
    change[words.starts[gone]] += 1
    change[ends[gone]] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    offsets = np.concatenate(([0], np.cumsum(keep)))[texts.offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[keep])]).cast(pa.string())


def _remove(text_col: str, length: int, layout: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, spans = batch.column(0), batch.column(1)
            column = docs.flatten()[docs.type.get_field_index(text_col)]
            for texts in text_slices(column):
                words = find_words(texts)
                gone = _covered(words, spans.slice(texts.first_row, len(texts)), length)
                removed = np.bincount(words.owners()[gone], minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [docs.slice(texts.first_row, len(texts)), pa.array(words.counts(), pa.int64()),
                     pa.array(removed, pa.int64()), cut_words(texts, words, gone) if layout else join_words(texts, words, ~gone)],
                    ["doc", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 35, layout: bool = False) -> DataFrame:
    """Drop every word covered by a window of ``length`` words that also starts elsewhere.

    All copies of a passage go, the first included; windows are judged on the input texts.
    Returns one row per input row: ``doc`` (the whole input row as a struct, so that column
    names never clash), ``n_words``, ``n_removed`` and ``kept_text``: kept words joined by one space or,
    with ``layout``, the text as it stands without the removed words, so that nothing else in it changes.

    A null or empty text has no words and gives an empty ``kept_text``. A text shorter than
    ``length`` words keeps everything. A repeated row, and a row with a repeated or null id,
    counts as a further copy of its text. Windows are told apart by two 64-bit hashes.
    """
    if length < 2:
        raise ValueError("length must be 2 or more words")
    rows = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.struct("*").alias("doc"))
    spans = repeated_spans(rows, text_col, length)
    schema = T.StructType([T.StructField("doc", docs.schema), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return rows.join(spans, "key", "left").select("doc", "spans").mapInArrow(_remove(text_col, length, layout), schema)
