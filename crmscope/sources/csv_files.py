"""CSV files as tables, read by many tasks even where quoted fields hold line breaks.

Whether a line break ends a record depends on the quotes before it, back to the start of the file.
So one light pass counts the quotes of each file split, and running totals tell which splits start
inside a quoted field. Each task can then put the records of its splits together on its own; a record
that crosses a split comes out in pieces, which are joined by file.

Files that can't be read as CSV are skipped and listed by ``file_report``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmscope.session import scratch_path
from crmscope.sources.export_lines import NULL_TOKENS, field_values, strip_bom

WHOLE, OPENED, CONTINUED = 0, 1, 2


def normal_name(name: str, style: str = "lower") -> str:
    n = re.sub(" ", "_", name.replace("\ufeff", "").strip())
    if style == "lower":
        return n.lower()
    if style == "title":
        return "_".join(p[:1].upper() + p[1:].lower() for p in n.split("_"))
    return n


def normalize_names(df: DataFrame, style: str = "lower") -> DataFrame:
    """Trim names, turn spaces into underscores, then keep case, lower-case or title-case
    each underscore-separated word (``CSAT_Score`` -> ``Csat_Score``). Names that collide
    after normalization (Spark resolves names ignoring case) raise an error."""
    names = [normal_name(c, style) for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {old!r} both become {new!r}")
        seen[new.lower()] = old
    return df.toDF(*names)


def _lines(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Physical lines with their file and file split (``start``), in file order within a task."""
    place = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n")
            .option("ignoreCorruptFiles", "true").text(path)
            .select(place[0].alias("path"), F.xxhash64(place[0]).alias("file"), place[1].alias("start"), F.col("value").alias("line")))


def scan_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """One row per file split: ``path``, ``file``, ``start``, ``header`` (first line, in the first split only) and
    ``inside`` (whether the split starts within a quoted field), with ``closed`` (whether the file's quotes pair up)."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    splits = _lines(spark, path, glob).withColumn("at", F.monotonically_increasing_id()).groupBy("path", "file", "start").agg(
        F.sum(quotes).alias("quotes"), F.min(F.when(F.col("start") == 0, F.struct("at", "line"))).alias("first"))
    stored = scratch_path(spark, "csv-splits")
    by_file = Window.partitionBy("file")
    before = by_file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits.select("path", "file", "start", strip_bom(F.regexp_replace("first.line", "\r$", "")).alias("header"),
                  (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"),
                  (F.sum("quotes").over(by_file) % 2 == 0).alias("closed")).write.parquet(stored)
    return spark.read.parquet(stored)


def file_report(spark: SparkSession, path: str, splits: DataFrame, columns: Sequence[str], glob: str = "*.csv", style: str = "lower") -> DataFrame:
    """One row per file below ``path`` and, for a file that is skipped, the ``problem``."""
    # The names that Spark's own file listing holds; a scan would leave out empty files.
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(path).inputFiles()
    # A scan names a file without an authority file:/x, the listing file:///x.
    listed = spark.createDataFrame([(re.sub("^([^:/]+):///", r"\1:/", f),) for f in files], "path string").withColumn("file", F.xxhash64("path"))
    names = F.transform(field_values(F.col("header")), lambda n: F.lower(F.replace(F.trim(n), F.lit(" "), F.lit("_"))))
    known = F.arrays_overlap(names, F.array(*[F.lit(c.lower()) for c in columns])) if columns else F.lit(True)
    first = splits.where("start = 0").select("file", "closed", "header", known.alias("known"))
    problem = F.when(F.col("header").isNull(), "the file is empty or can't be read") \
        .when(~F.col("closed"), "a quoted field is never closed").when(~F.col("known"), "the header has none of the columns")
    return listed.join(first, "file", "left").select("path", "file", problem.alias("problem"), "header")


def _record_pieces(inside: set[tuple[int, int]]):
    """Lines put together to records; the first record of each file, its header, is left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, begun, quoted, header = None, [], True, 0, False

        def rows(kind: int, texts: pa.Array) -> pa.RecordBatch:
            n = len(texts)
            return pa.RecordBatch.from_arrays([pa.array([split[0]] * n, pa.int64()), pa.array([split[1]] * n, pa.int64()),
                                               pa.array([kind] * n, pa.int32()), texts.cast(pa.string())], ["file", "start", "kind", "record"])
        for batch in batches:
            file, start = (batch.column(k).to_numpy() for k in (0, 1))
            edges = np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, len(file)]):
                if a == b:
                    continue
                if split != (file[a], start[a]):
                    if held:
                        yield rows(OPENED if begun else CONTINUED, pa.array(["\n".join(held)]))
                    split, held, header = (file[a], start[a]), [], start[a] == 0
                    quoted = int((int(file[a]), int(start[a])) in inside)
                    begun = not quoted
                lines = batch.column(2).slice(a, b - a)
                odd = (quoted + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
                quoted = int(odd[-1])
                ends = np.flatnonzero(odd == 0) + 1
                done = int(ends[-1]) if len(ends) else 0
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), lines.slice(0, done)), "\n")
                if len(texts) and (held or not begun or header):
                    first = pa.array(["\n".join([*held, texts[0].as_py()])])
                    if not header:
                        yield rows(WHOLE if begun else CONTINUED, first)
                    texts, held, begun, header = texts[1:], [], True, False
                if len(texts):
                    yield rows(WHOLE, texts)
                held += lines.slice(done).to_pylist()
        if held:
            yield rows(OPENED if begun else CONTINUED, pa.array(["\n".join(held)]))
    return run


def csv_records(spark: SparkSession, path: str, splits: DataFrame, glob: str = "*.csv") -> DataFrame:
    """``file``, ``record``: the text of every record, line breaks in quoted fields included, without headers."""
    # Two numbers for each split of the input that starts within a quoted field.
    inside = {(r.file, r.start) for r in splits.where("inside").select("file", "start").collect()}
    pieces = _lines(spark, path, glob).select("file", "start", "line").mapInArrow(
        _record_pieces(inside), "file long, start long, kind int, record string")
    whole = pieces.where(F.col("kind") == WHOLE).select("file", "record")
    if not inside:
        return whole
    order = Window.partitionBy("file").orderBy("start", F.desc("kind"))
    crossing = pieces.where(F.col("kind") != WHOLE).withColumn("number", F.count_if(F.col("kind") == OPENED).over(order))
    joined = crossing.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", (-F.col("kind")).alias("k"), "record"))).alias("p"))
    return whole.union(joined.select("file", F.array_join("p.record", "\n").alias("record")))


def typed(value: Column, kind: T.DataType) -> Column:
    """A field's text as ``kind``; an empty field, and a text that isn't of that kind, is null."""
    text = F.when(value != "", value)
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, drop_surplus_rows: bool = True,
             style: str = "lower", null_tokens: Sequence[str] = NULL_TOKENS, glob: str = "*.csv",
             splits: DataFrame | None = None) -> DataFrame:
    """Read the CSV files below ``path``, each with its own header, into one table.

    Columns are found by name, so files may order them differently; one that a file lacks is null.
    Without a ``schema`` the columns are those of all headers, as text. Fields equal to one of
    ``null_tokens`` (trimmed, any case) and empty fields are null. Records with more fields than their
    header are dropped when ``drop_surplus_rows``; short ones are padded; blank lines are no records.
    Unreadable files are skipped; ``file_report`` names them. ``splits``: the result of ``scan_files``, if at hand.
    """
    splits = splits if splits is not None else scan_files(spark, path, glob)
    wanted = [f.name for f in schema.fields] if schema else []
    good = file_report(spark, path, splits, wanted, glob, style).where("problem IS NULL").select("file", field_values(F.col("header")).alias("names"))
    headers = [r.names for r in good.select("names").distinct().collect()]
    for names in headers:
        seen = [normal_name(n, style).lower() for n in names]
        if len(set(seen)) < len(seen):
            raise ValueError(f"two columns of the header {names} have one name")
    if schema is None:
        found = dict.fromkeys(normal_name(n, style) for names in sorted(headers) for n in names)
        schema = T.StructType([T.StructField(n, T.StringType()) for n in found])
    records = csv_records(spark, path, splits, glob).where("trim(record) NOT IN ('', '\r')")
    if len(headers) == 1 and splits.select("file").distinct().count() == good.count():
        rows = records.withColumn("names", F.array(*[F.lit(n) for n in headers[0]]))
    else:
        rows = records.join(good, "file")
    rows = rows.select("names", field_values(F.regexp_replace("record", "\r$", "")).alias("fields"))
    if drop_surplus_rows:
        rows = rows.where(F.size("fields") <= F.size("names"))
    columns = []
    for f in schema.fields:
        spellings = sorted({n for names in headers for n in names if normal_name(n, style).lower() == f.name.lower()})
        place = F.coalesce(*[F.nullif(F.array_position("names", F.lit(n)), F.lit(0)) for n in spellings]) if spellings else F.lit(None).cast("bigint")
        value = F.get("fields", (place - 1).cast("int"))
        if null_tokens:
            value = F.when(~F.lower(F.trim(value)).isin(*null_tokens), value)
        columns.append(typed(value, f.dataType).alias(f.name))
    return rows.select(*columns)
