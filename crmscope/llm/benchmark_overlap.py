"""Benchmark passages in a corpus, found through suffix arrays of the corpus.

The corpus is read in shards of a few megabytes. Each shard gets a suffix array over its words;
every benchmark suffix is then searched in it by bisection, one word further at a time and all
suffixes at once, until no place of the shard agrees any longer. That gives the longest verbatim
match of each benchmark suffix, and all its places, without a shuffle: shards never meet.

Benchmark items travel to the tasks in blocks of bounded size. There is one block unless the items
take more than ``BLOCK_BYTES``; each further block is another pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmscope.llm.storage import stored
from crmscope.llm.words import NOT_LETTER_OR_DIGIT, find_words, text_slices, word_hashes

BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20
END = -1


class Suffixes(NamedTuple):
    """Benchmark suffixes that hold a whole window.

    ``words`` has the items' words as places in ``vocabulary`` (from 1), each item closed by ``END``.
    A suffix has its start in ``words``, the size of its window, and the number of that window among
    the distinct ones; ``holders`` lists the items of window ``w`` from ``bounds[w]`` on.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    windows: np.ndarray
    items: np.ndarray
    holders: np.ndarray
    bounds: np.ndarray
    longest_item: int
    ids: list


def benchmark_suffixes(ids: pa.Array, texts: pa.Array, length: int) -> Suffixes:
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in text_slices(texts):
        found = find_words(part, NOT_LETTER_OR_DIGIT)
        hashes.append(word_hashes(part, found, lower=True))
        counts.append(found.counts())
    hashes, counts = np.concatenate(hashes), np.concatenate(counts)
    vocabulary, places = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(counts)), counts)
    longest = int(counts.max(initial=0))
    words = np.full(len(hashes) + len(counts) + longest + 1, END, np.int64)
    words[np.arange(len(hashes)) + owner] = places + 1
    within = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    size = np.minimum(counts, length)
    whole = within <= (counts - size)[owner]
    items = owner[whole]
    starts, sizes = (np.arange(len(hashes)) + owner)[whole], size[items]
    table = np.full((len(starts), length), END, np.int64)
    for k in range(length):
        table[:, k] = np.where(k < sizes, words[starts + k], END)
    windows = np.unique(table, axis=0, return_inverse=True)[1].reshape(-1) if len(starts) else np.zeros(0, np.int64)
    held = np.unique(np.stack([windows, items], 1), axis=0)
    bounds = np.searchsorted(held[:, 0], np.arange(windows.max(initial=-1) + 2))
    return Suffixes(vocabulary, words, starts, sizes, windows, items, held[:, 1], bounds, longest, ids.to_pylist())


def suffix_array(symbols: np.ndarray, depth: int, largest: int) -> np.ndarray:
    """Starts of the suffixes in the order of their first ``depth`` symbols; a 0 ends a suffix.

    ``symbols`` ends with ``depth`` zeros or more. Suffixes that start with 0 are left out, and those
    equal up to ``depth`` or their end stand in any order. Sorted by as many symbols as fit into one
    number, then by twice as many each time, where only suffixes that are still equal are sorted again.
    """
    live = np.flatnonzero(symbols)
    n = len(symbols)
    bits = max(1, int(largest).bit_length())
    width = min(62 // bits, depth)
    key, going = np.zeros(len(live), np.int64), np.ones(len(live), bool)
    for k in range(width):
        symbol = symbols[live + k] * going
        going &= symbol > 0
        key = (key << bits) | symbol
    by = np.argsort(key)
    order, key, going = live[by], key[by], going[by]
    rank, open_ = np.zeros(n + 1, np.int64), np.zeros(n + 1, bool)
    new = np.ones(len(order), bool)
    new[1:] = key[1:] != key[:-1]
    first = np.flatnonzero(new)
    rank[order] = np.repeat(first, np.diff(np.append(first, len(order)))) + 1
    open_[order] = going
    while width < depth:
        place = rank[order] - 1
        tied = np.bincount(place, minlength=len(order))[place] > 1
        at = np.flatnonzero(tied & open_[order])
        if not len(at):
            break
        part = order[at]
        key = rank[part] * (n + 1) + rank[np.minimum(part + width, n)]
        by = np.argsort(key)
        part, key = part[by], key[by]
        going = open_[np.minimum(part + width, n)]
        order[at] = part
        new = np.ones(len(part), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        ranks = np.repeat(at[first], np.diff(np.append(first, len(part)))) + 1
        rank[part], open_[part] = ranks, going
        width *= 2
    return order


def _bisect(symbols: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, value: np.ndarray) -> np.ndarray:
    """The first place of each range of ``order`` whose symbol at ``depth`` is ``value`` or more."""
    low, high = low.copy(), high.copy()
    while len(at := np.flatnonzero(low < high)):
        middle = (low[at] + high[at]) >> 1
        less = symbols[order[middle] + depth] < value[at]
        low[at[less]] = middle[less] + 1
        high[at[~less]] = middle[~less]
    return low


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges, and the range of each."""
    sizes = high - low
    which = np.repeat(np.arange(len(low)), sizes)
    return np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes), which


class Found(NamedTuple):
    """Places in a shard: each occurrence of a distinct window, and of each suffix's longest match."""

    start: np.ndarray
    size: np.ndarray
    window: np.ndarray
    longest_start: np.ndarray
    longest_size: np.ndarray
    longest_item: np.ndarray


def search(symbols: np.ndarray, order: np.ndarray, asked: Suffixes) -> Found:
    """Bisect for every benchmark suffix until its longest match is known."""
    n = len(asked.starts)
    low, high, length = np.zeros(n, np.int64), np.full(n, len(order)), np.zeros(n, np.int64)
    window_low, window_high = np.zeros(n, np.int64), np.zeros(n, np.int64)
    active, depth = np.arange(n), 0
    while len(active):
        word = asked.words[asked.starts[active] + depth]
        left = _bisect(symbols, order, low[active], high[active], depth, word)
        right = _bisect(symbols, order, left, high[active], depth, word + 1)
        more = (right > left) & (word != END)
        active, depth = active[more], depth + 1
        low[active], high[active], length[active] = left[more], right[more], depth
        full = active[asked.sizes[active] == depth]
        window_low[full], window_high[full] = low[full], high[full]
    held = np.flatnonzero(window_high > window_low)
    one = held[np.unique(asked.windows[held], return_index=True)[1]]
    places, which = _ranges(window_low[one], window_high[one])
    same = np.stack([low[held], high[held], length[held]], 1)
    best = held[np.unique(same, axis=0, return_index=True)[1]] if len(held) else held
    longest, whose = _ranges(low[best], high[best])
    return Found(order[places], asked.sizes[one][which], asked.windows[one][which],
                 order[longest], length[best][whose], asked.items[best][whose])


LONGEST = pa.struct([("start", pa.int64()), ("words", pa.int64()), ("item_id", pa.string())])


def _matches(text_col: str, asked):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes: Suffixes = asked.value
        for batch in batches:
            docs = batch.column(0)
            column = docs.flatten()[docs.type.get_field_index(text_col)]
            for texts in text_slices(column, SHARD_BYTES):
                words = find_words(texts, NOT_LETTER_OR_DIGIT)
                earlier = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [earlier.column(0), pa.array(words.counts(), pa.int64()), *_shard_matches(texts, words, suffixes, earlier)],
                    ["doc", "n_words", "hits", "item_ids", "longest"])
    return run


def _shard_matches(texts, words, asked: Suffixes, earlier: pa.RecordBatch) -> list[pa.Array]:
    """For each text its runs of hit words, the items found and the longest match, those of earlier blocks included."""
    hashes = word_hashes(texts, words, lower=True)
    owner = words.owners()
    symbols = np.zeros(len(hashes) + len(texts) + asked.longest_item + 1, np.int64)
    if len(asked.vocabulary):
        place = np.minimum(np.searchsorted(asked.vocabulary, hashes), len(asked.vocabulary) - 1)
        symbols[np.arange(len(hashes)) + owner] = np.where(asked.vocabulary[place] == hashes, place + 1, 0)
    order = suffix_array(symbols, max(asked.longest_item, 1), len(asked.vocabulary))
    found = search(symbols, order, asked)
    text_starts = words.bounds[:-1] + np.arange(len(texts))
    hits, ids, longest = (earlier.column(k).to_pylist() for k in (2, 3, 4))
    text = np.searchsorted(text_starts, found.start, "right") - 1
    by = np.lexsort((found.start, text))
    at, ends = np.unique(text[by], return_index=True)
    for row, places in zip(at, np.split(by, ends[1:])):
        start = found.start[places] - text_starts[row]
        hits[row] = _merged(hits[row], start, start + found.size[places])
        windows = np.unique(found.window[places])
        items = np.unique(asked.holders[_ranges(asked.bounds[windows], asked.bounds[windows + 1])[0]])
        ids[row] = [*(ids[row] or []), *(asked.ids[i] for i in items)]
    text = np.searchsorted(text_starts, found.longest_start, "right") - 1
    by = np.lexsort((found.longest_item, found.longest_start, -found.longest_size, text))
    for k in by[np.unique(text[by], return_index=True)[1]]:
        row = text[k]
        if longest[row] is None or longest[row]["words"] < found.longest_size[k]:
            longest[row] = {"start": int(found.longest_start[k] - text_starts[row]), "words": int(found.longest_size[k]),
                            "item_id": asked.ids[found.longest_item[k]]}
    return [pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array(ids, pa.list_(pa.string())), pa.array(longest, LONGEST)]


def _merged(earlier: list | None, start: np.ndarray, end: np.ndarray) -> list[dict]:
    """Runs of words without overlap, in order."""
    if earlier:
        start = np.concatenate([[x["start"] for x in earlier], start])
        end = np.concatenate([[x["end"] for x in earlier], end])
        by = np.argsort(start)
        start, end = start[by], end[by]
    reach = np.maximum.accumulate(end)
    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    last = np.append(first[1:], len(start)) - 1
    return [{"start": int(a), "end": int(b)} for a, b in zip(start[first], reach[last])]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, length: int = 10, text_col: str = "text", item_id: str = "item_id",
                            item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where the corpus holds ``length`` consecutive words of a benchmark item, or a whole shorter item.

    Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
    Returns one row for each document: ``doc`` (the whole input row as a struct, so that column names
    never clash), ``n_words``, ``hits`` (runs of hit words: first word and the one after the last,
    counted from 0), ``item_ids`` (as strings, sorted, each once) and ``longest`` (the longest
    verbatim match: its first word, number of words and item).

    Without a match, ``hits`` and ``item_ids`` are empty and ``longest`` is null; so for null or empty
    texts, and for an empty benchmark. An item without words is never found. Repeated documents each
    get their row; rows of the benchmark with one id count as one item, and a null id as the item "null".
    """
    if length < 1:
        raise ValueError("length must be 1 or more words")
    spark = docs.sparkSession
    texts = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("id"), F.col(item_text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    schema = T.StructType([
        T.StructField("doc", docs.schema), T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
        T.StructField("longest", T.StructType([T.StructField("start", T.LongType()), T.StructField("words", T.LongType()),
                                               T.StructField("item_id", T.StringType())]))])
    none = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[1:]}
    rows = docs.select(F.struct("*").alias("doc"), *none.values())
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        asked = spark.sparkContext.broadcast(benchmark_suffixes(part.column("id"), part.column("text"), length))
        if block:
            rows = stored(rows, "benchmark-passages")
        rows = rows.mapInArrow(_matches(text_col, asked), schema)
    return rows.select("doc", "n_words", F.coalesce("hits", F.array().cast(schema["hits"].dataType)).alias("hits"),
                       F.array_sort(F.array_distinct(F.coalesce("item_ids", F.array().cast("array<string>")))).alias("item_ids"), "longest")


def without_benchmark_passages(docs: DataFrame, items: DataFrame, length: int = 10, **columns: str) -> DataFrame:
    """The documents that hold no passage of the benchmark, with their columns as they were."""
    return find_benchmark_passages(docs, items, length, **columns).where(F.size("hits") == 0).select("doc.*")
