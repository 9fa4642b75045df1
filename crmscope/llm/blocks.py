"""Blocks of rows that wait for answers about their distinct words.

Some jobs need a fact about every word of every text (its token ids, its count in the corpus).
One row per word occurrence would be many times the corpus, and the table of distinct words
has no size bound, so it can't be broadcast. Instead each block of texts asks once for each of
its own distinct words:

- ``questions`` (block, bucket, data): a block's distinct words, dealt by hash into buckets;
- one task per bucket sees equal words of all blocks together and answers each once;
- answers go back to their block, which meets its texts again.

Blocks are numbered by partition and place. A table read from files gives the same numbers each
time it is read; write other data to files first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from crmscope.llm.words import text_slices

BLOCK_BYTES = 8 << 20
PACKED = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))


def pack(columns: dict) -> bytes:
    batch = pa.RecordBatch.from_pydict(columns)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=PACKED) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpack(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch()


def numbered_blocks(batches: Iterator[pa.RecordBatch], text_column: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for texts in text_slices(batch.column(text_column), BLOCK_BYTES):
            yield number, batch.slice(texts.first_row, len(texts))
            number += 1


def packed_blocks(docs: DataFrame) -> DataFrame:
    """``block``, ``data``: the rows of ``docs``, whose last column is the text."""
    last = len(docs.columns) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in numbered_blocks(batches, last):
            yield pa.RecordBatch.from_pydict({
                "block": [number], "data": [pack(dict(zip(rows.schema.names, rows.columns)))]})
    return docs.mapInArrow(run, "block long, data binary")


def questions(docs: DataFrame, ask: Callable[[pa.RecordBatch], Iterator[tuple[int, dict]]]) -> DataFrame:
    """``block``, ``bucket``, ``data`` for what ``ask`` yields for each block: a bucket and its columns."""
    last = len(docs.columns) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in numbered_blocks(batches, last):
            found = [(bucket, pack(columns)) for bucket, columns in ask(rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(found), pa.int64()), pa.array([x for x, _ in found], pa.int32()),
                 pa.array([x for _, x in found], pa.binary())], ["block", "bucket", "data"])
    return docs.mapInArrow(run, "block long, bucket int, data binary")


def bucket_count(docs: DataFrame) -> int:
    """Buckets of distinct words: as many as the session's shuffle partitions."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
