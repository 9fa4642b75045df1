"""Byte-level BPE encoding and decoding of whole corpora with a public rank file.

Each distinct word is encoded once in the whole corpus. Blocks of texts send their distinct
words out, one task per bucket of words encodes them, and the ids go back to the blocks, where
each text is put together by word position. Decoding looks every id up in the table of token
bytes, whose size is that of the vocabulary.

A word here is text between single spaces or line feeds, together with the one before it. The
split pattern always breaks there, so words can be encoded one by one with the same result as
the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from crmscope.llm.blocks import bucket_count, pack, packed_blocks, questions, unpack
from crmscope.llm.words import signed, span_hashes, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER_SPACE = re.compile(r"[^\S \n]")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, read by Spark."""
    lines = [row.value.split() for row in spark.read.text(path).collect() if row.value.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=2)
def _encoder(table: tuple) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(table), special_tokens={})


def split_words(text: str) -> list[str]:
    """The words of a text, each with a sign of what stands before it.

    ``\\n`` first: a line feed, part of the word; ``\\t`` first: nothing, the tab is only the sign; else a
    space. The text is taken as if a line feed came before it, whose token is dropped later.
    """
    if not OTHER_SPACE.search(text):
        words = ("\n" + text).replace("\n", " \n").split(" ")[1:]
        if "" not in words and "\n" not in words:
            return words
    first, *rest = LONE_SPACE.split(text)
    return ["\t\n", "\t" + first, *rest]


def _encode_word(encoder: tiktoken.Encoding, word: str) -> list[int]:
    return encoder.encode_ordinary(word[1:] if word[:1] == "\t" else word if word[:1] == "\n" else " " + word)


def _distinct_words(rows: pa.RecordBatch, buckets: int) -> tuple[pa.Array, np.ndarray]:
    """A block's distinct words, sorted by bucket and name, and where each bucket starts."""
    words = set()
    for text in rows.column(rows.num_columns - 1):
        words.update(split_words(text.as_py() or ""))
    column = pa.array(sorted(words), pa.large_string())
    bucket = np.concatenate([signed(span_hashes(part.data.astype(np.uint64) + np.uint64(1), part.offsets[:-1], part.offsets[1:]))
                             for part in text_slices(column)]) % buckets
    order = np.argsort(bucket, kind="stable")
    return column.take(pa.array(order)), np.searchsorted(bucket[order], np.arange(buckets + 1))


def _ask(buckets: int):
    def run(rows: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
        words, bounds = _distinct_words(rows, buckets)
        for k in np.flatnonzero(np.diff(bounds)):
            yield int(k), {"word": words[bounds[k]:bounds[k + 1]]}
    return run


def _one_row(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _encode_bucket(ranks):
    """Each distinct word of a bucket encoded once; answers have the order of the questions."""
    def run(rows: pa.Table) -> pa.Table:
        encoder = _encoder(ranks.value)
        small = pa.uint16() if len(ranks.value) < 1 << 16 and encoder.max_token_value < 1 << 16 else pa.int32()
        asked = [unpack(x).column(0) for x in rows["data"]]
        words = pa.chunked_array(asked).combine_chunks().dictionary_encode()
        ids = pa.array([_encode_word(encoder, x.as_py()) for x in words.dictionary], pa.list_(small))
        answers, at = [], 0
        for column in asked:
            found = ids.take(words.indices.slice(at, len(column)))
            answers.append(pack({"n": _one_row(found.value_lengths()), "ids": _one_row(found.flatten())}))
            at += len(column)
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "data": pa.array(answers, pa.binary())})
    return run


def _assemble(schema: pa.Schema, buckets: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows = unpack(texts["data"][0])
        words, _ = _distinct_words(rows, buckets)
        place = dict(zip(words.to_pylist(), range(len(words))))
        known = [unpack(answers["data"][int(k)]) for k in np.argsort(answers["bucket"].to_numpy())]
        sizes = np.concatenate([x.column(0)[0].values.to_numpy() for x in known])
        flat, starts = np.concatenate([x.column(1)[0].values.to_numpy() for x in known]), np.cumsum(sizes) - sizes
        if len(sizes) != len(words):
            raise RuntimeError("the texts changed between two reads; write them to files first")
        ids = []
        for text in rows.column(rows.num_columns - 1):
            at = np.fromiter(map(place.__getitem__, split_words(text.as_py() or "")), np.int64)
            stops = np.cumsum(sizes[at])
            ids.append(flat[np.repeat(starts[at] - (stops - sizes[at]), sizes[at]) + np.arange(stops[-1])][1:])
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
        tokens = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))
        return pa.Table.from_arrays([rows.column(0), tokens], schema=schema)
    return run


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``token_ids`` of every row's whole text.

    Special tokens have no meaning: their names are encoded as text. A null or empty text gives an
    empty list. Repeated rows and null ids are kept as they are. ``docs`` must come from files (see
    ``blocks``).
    """
    table = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))
    docs = docs.select(docs[id_col].alias(id_col), docs[text_col].alias("text_" if id_col == "text" else "text"))
    schema = T.StructType([docs.schema[0], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    buckets = bucket_count(docs)
    answers = questions(docs, _ask(buckets)).groupBy("bucket").applyInArrow(
        _encode_bucket(table), "block long, bucket int, data binary")
    return packed_blocks(docs).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _assemble(to_arrow_schema(schema), buckets), schema)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with a ``decoded`` column: the bytes that each list of token ids stands for.

    A null list gives no bytes. An id that the rank file lacks is an error.
    """
    tokens = sorted(ranks, key=ranks.get)
    numbers = np.array([ranks[x] for x in tokens])
    sizes = np.full(int(numbers.max(initial=0)) + 1, -1)
    sizes[numbers] = [len(x) for x in tokens]
    starts = np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
    table = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), starts, sizes))
    position = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, starts, sizes = table.value
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                lists = batch.column(position)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                n = sizes[ids]
                if len(n) and n.min() < 0:
                    raise ValueError("a token id is not in the rank file")
                stops = np.concatenate(([0], np.cumsum(n)))
                data = letters[np.repeat(starts[ids] - stops[:-1], n) + np.arange(stops[-1])]
                rows = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
                text = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(stops[rows].astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "decoded"])
    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
