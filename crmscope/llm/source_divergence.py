"""How far each source's wording differs from its language, and from each other source.

Partitions fold whole documents into stripes: for a term, its number of documents and occurrences
in each source. Stripes are combined inside the task and leave it when they fill their share of
memory, so a frequent word costs a task one row and not one for each occurrence. Equal terms then
meet by key, and each merged stripe gives the term's part of every divergence at once.

Frequencies are smoothed whole numbers out of ``SCALE``, and all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmscope.llm.storage import stored
from crmscope.llm.words import NOT_LETTER, find_words, text_slices, word_hashes

SCALE = 1_000_000_000
STRIPE_BYTES = 48 << 20
TABLE_CELLS = 1 << 20
STRIPES = "lang string, term string, stripe array<struct<source:string,docs:bigint,count:bigint>>"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def count_terms(texts, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each group of texts: the term, its group, its documents and its occurrences."""
    words = find_words(texts, NOT_LETTER)
    hashes, first, term = np.unique(word_hashes(texts, words, lower=True), return_index=True, return_inverse=True)
    n = max(len(hashes), 1)
    in_text, counts = np.unique(words.owners() * n + term, return_counts=True)
    key, at = np.unique(groups[in_text // n] * n + in_text % n, return_inverse=True)
    docs = np.bincount(at, minlength=len(key)).astype(np.int64)
    total = np.bincount(at, weights=counts, minlength=len(key)).astype(np.int64)
    starts, sizes = words.starts[first], words.ends[first] - words.starts[first]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    source = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    names = pa.Array.from_buffers(pa.large_string(), len(hashes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[texts.data[source]])])
    return names.take(pa.array(key % n)), key // n, docs, total


def _combined(parts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(parts).group_by(["lang", "term", "source"], use_threads=False).aggregate(
        [("docs", "sum"), ("count", "sum")]).rename_columns(["lang", "term", "source", "docs", "count"])


def _stripes(table: pa.Table) -> Iterator[pa.RecordBatch]:
    table = table.sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()
    lang, term = (table.column(c).combine_chunks() for c in ("lang", "term"))
    new = np.ones(len(table), bool)
    if len(table) > 1:
        same = pc.and_(pc.equal(lang[1:], lang[:-1]), pc.equal(term[1:], term[:-1]))
        new[1:] = ~same.to_numpy(zero_copy_only=False)
    first = np.flatnonzero(new)
    cells = pa.StructArray.from_arrays([table.column(c).combine_chunks() for c in ("source", "docs", "count")], ["source", "docs", "count"])
    stripe = pa.ListArray.from_arrays(pa.array(np.append(first, len(table)), pa.int32()), cells)
    whole = pa.RecordBatch.from_arrays([lang.take(pa.array(first)), term.take(pa.array(first)).cast(pa.string()), stripe], ["lang", "term", "stripe"])
    for at in range(0, len(whole), 10_000):
        yield whole.slice(at, 10_000)


def _fold(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            pairs = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
            for texts in text_slices(batch.column(2)):
                own = pairs.slice(texts.first_row, len(texts))
                langs, sources = (own.field(k).dictionary_encode() for k in (0, 1))
                width = max(len(sources.dictionary), 1)
                groups = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
                term, group, docs, count = count_terms(texts, groups)
                held.append(pa.table({"lang": langs.dictionary.take(pa.array(group // width)), "term": term,
                                      "source": sources.dictionary.take(pa.array(group % width)), "docs": docs, "count": count}))
                size += held[-1].nbytes
                if size > limit:
                    held = [_combined(held)]
                    size = held[0].nbytes
                    if 2 * size > limit:
                        yield from _stripes(held[0])
                        held, size = [], 0
        if held:
            yield from _stripes(_combined(held))
    return run


def term_stripes(docs: DataFrame, limit: int = STRIPE_BYTES) -> DataFrame:
    """``lang``, ``term``, ``stripe`` (``source``, ``docs``, ``count``) of ``lang``, ``source``, ``text``, each term once per language."""
    parts = docs.select("lang", "source", "text").mapInArrow(_fold(limit), STRIPES)
    # Both groupings below keep to the partitions of this one exchange.
    cells = parts.repartition("lang", "term").select("lang", "term", F.explode("stripe").alias("c"))
    merged = cells.groupBy("lang", "term", "c.source").agg(F.sum("c.docs").alias("docs"), F.sum("c.count").alias("count"))
    return merged.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "docs", "count")).alias("stripe"))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * count / total)`` without leaving 64 bits: a long division by thousands."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    difference = p - q
    return difference * difference // (p + q)


def _divergences(groups, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = groups.value, {}
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                sources, totals, terms, total = known[lang]
                if lang not in sums:
                    sums[lang] = np.zeros((len(sources), len(sources)), np.int64)
                own = batch.filter(pc.equal(batch.column(0), lang))
                step = max(1, TABLE_CELLS // len(sources))
                for at in range(0, len(own), step):
                    part = own.slice(at, step)
                    stripes = part.column(2)
                    source, _, count = stripes.flatten().flatten()
                    row = np.repeat(np.arange(len(part)), stripes.value_lengths().to_numpy())
                    column = pc.index_in(source, pa.array(sources, pa.string())).to_numpy()
                    table = np.zeros((len(part), len(sources)), np.int64)
                    table[row, column] = count.to_numpy()
                    p = shares(table + 2, totals + 2 * terms)
                    q = shares(table.sum(1) + 2, np.int64(total + 2 * terms))
                    for k in range(len(sources)):
                        sums[lang][k, k + 1:] += divergence(p[:, k + 1:], p[:, k:k + 1]).sum(0)
                    value = np.where((table > 0) & (p > q[:, None]), divergence(p, q[:, None]), -1)
                    least = np.partition(value, -top, 0)[-top] if len(part) > top else np.full(len(sources), -1)
                    row, column = np.nonzero((value >= 0) & (value >= least))
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(row), pa.string()), "source": pa.array(sources, pa.string()).take(pa.array(column)),
                        "part": pa.array(["term"] * len(row), pa.string()), "item": part.column(1).take(pa.array(row)), "value": value[row, column]})
        for lang, table in sums.items():
            sources = known[lang][0]
            a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
            names = pa.array(sources, pa.string())
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a)), "part": pa.array(["pair"] * len(a), pa.string()),
                "item": names.take(pa.array(b)), "value": (table + table.T)[a, b]})
    return run


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, limit: int = STRIPE_BYTES) -> DataFrame:
    """Divergence of every pair of sources of a language, and the terms that set each source apart.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z as a-z; those in fewer than
    ``min_docs`` documents of a language are left out. A term's share in a source, or in the whole
    language, is ``1 + floor(SCALE * (count + 2) / (all + 2 * terms))``, and two shares differ by
    ``floor((p - q)**2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. Part ``pair`` has every other source of
    the language, with the sum over all its terms; part ``term`` has the ``top`` terms that a source uses more
    than its language does. The largest value ranks first, ties in the order of UTF-8 bytes.

    A null ``lang``, ``source`` or ``text`` counts as empty text, so rows without either form a group of
    their own. Repeated rows count as often as they stand there. Sources without terms still have their
    pairs, with 0 if the language has no term; an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(term_stripes(rows, limit).where(F.aggregate("stripe", F.lit(0).cast("bigint"), lambda n, c: n + c.docs) >= min_docs), "term-stripes")
    # One row for each source of a language: fewer than the rows that the result has for one such source.
    totals = kept.select("lang", F.explode("stripe").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.count").alias("count"))
    groups = stored(rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0, "count"), "source-totals")
    terms = {r.lang: r.terms for r in kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")).collect()}
    known: dict[str, list] = {}
    for r in groups.orderBy("lang", "source").collect():
        known.setdefault(r.lang, []).append((r.source, r["count"]))
    table = docs.sparkSession.sparkContext.broadcast({
        lang: ([s for s, _ in own], np.array([n for _, n in own], np.int64), terms.get(lang, 0), sum(n for _, n in own)) for lang, own in known.items()})
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    found = kept.mapInArrow(_divergences(table, top), "lang string, source string, part string, item string, value bigint")
    summed = found.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top))
