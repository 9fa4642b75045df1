"""Web archives (WARC 1.1) written and read by Spark through any file system it knows.

A payload is handled as a table of chunks: record identifier, chunk number, bytes. On the way
out, an oversized payload becomes one WARC segment per chunk (a response and its continuation
records). On the way in, Spark unpacks archives line by line; they are parsed as a stream that yields
one row per chunk and carries the payload's digest and length along. So reading needs memory for some
lines and chunks, not for a record or file. Writing holds one page at a time, as its table does.
Archives of other tools are read as well, with one gzip member a record or one a file.

Equal payloads are stored once. The record with the smallest page id holds the payload,
the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 20
READ_BYTES = 1 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
ROW_TYPE = ("page_id string, url string, record_type string, refers_to string, chunk_no int, last boolean, "
            "payload binary, payload_bytes long, payload_digest string, record_id string, refers_to_record string")
PAYLOAD_RECORDS = ("response", "resource")


def base32_sha1(text: Column) -> Column:
    """SHA-1 of the UTF-8 text in upper-case base32: five hex digits are four base32 digits."""
    digest = F.sha1(text)
    return F.translate(F.concat(*[F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]),
                       HEX_DIGITS, BASE32_DIGITS)


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, at, n) for at, n in
                                                            ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null. Line breaks in it are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", captured: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a WARC record per page to gzip files in the new folder ``path``.

    Payloads of ``least_bytes`` or more are stored once; smaller ones always in full. A null html
    is an empty payload, a null url or id leaves its field out. Rows that share the smallest id of
    their payload are all stored as responses.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.xxhash64(F.col(id_col), F.col(url_col), html).alias("key"))
    digests = rows.select("key", "page_id", base32_sha1(F.col("html")).alias("digest"),
                          F.octet_length("html").cast("bigint").alias("bytes"))
    first = digests.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    revisits = digests.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("first_id"))) \
        .select("key", "first_id").distinct()
    rows = rows.join(revisits.withColumn("revisit", F.lit(True)), "key", "left") \
        .withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html"))

    revisit = F.col("revisit").isNotNull()
    chunks = F.greatest(F.lit(1), F.ceil(F.length("html") / CHUNK_CHARS)).cast("int")
    # Pages are cut before they become rows, so that no chunk's row carries the whole page.
    parts = F.when(revisit, F.array(F.lit(""))).when(chunks == 1, F.array("html")).otherwise(
        F.transform(F.sequence(F.lit(0), chunks - 1), lambda i: F.substring(F.col("html"), i * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS))))
    rows = rows.withColumn("n_chunks", F.when(revisit, F.lit(1)).otherwise(chunks)) \
        .select("page_id", "url", "digest", "bytes", "first_id", "revisit", "n_chunks", F.posexplode(parts).alias("no", "part"))
    first_chunk, split = F.col("no") == 0, F.col("n_chunks") > 1
    block = F.when(first_chunk & ~revisit, F.concat(F.lit(HTTP_HEAD), F.col("part"))).otherwise(F.col("part"))
    own = _record_id(F.col("page_id"), F.col("digest"))
    kind = F.when(revisit, "revisit").when(first_chunk, "response").otherwise("continuation")
    head = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.when(first_chunk, own).otherwise(F.concat(F.expr("left(own, length(own) - 1)"), F.lit("-"), F.col("no"), F.lit(">")))),
        _field("WARC-Date", F.lit(captured)), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Profile", F.when(revisit, F.lit(IDENTICAL))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id"), F.col("digest")))),
        _field("WARC-Segment-Number", F.when(split, F.col("no") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first_chunk, own)),
        _field("WARC-Segment-Total-Length", F.when(split & (F.col("no") == F.col("n_chunks") - 1), F.col("bytes") + len(HTTP_HEAD))),
        _field("Page-ID", F.col("page_id")), _field("Refers-To-Page-ID", F.when(revisit, F.col("first_id"))),
        _field("Payload-Length", F.col("bytes")),
        _field("Content-Type", F.when(first_chunk & ~revisit, F.lit("application/http; msgtype=response"))),
        _field("Content-Length", F.octet_length("block")), F.lit("\r\n"))
    # The writer's line separator is the pair of line breaks that ends every WARC record.
    rows.withColumn("block", block).withColumn("own", own).select(F.concat(head, F.col("block")).alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


class _Lines:
    """Lines of archives as one stream of bytes. Archives that follow each other are an archive, too."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.lines = (line.as_py() + b"\n" for batch in batches for line in batch.column(0))
        self.rest = b""

    def readline(self, most: int | None = None) -> bytes:
        """The next line, or its first ``most`` bytes."""
        line, self.rest = self.rest or next(self.lines, b""), b""
        if most is not None and len(line) > most:
            line, self.rest = line[:most], line[most:]
        return line

    def read(self, size: int) -> bytes:
        parts, held = [], 0
        while held < size and (line := self.readline()):
            parts.append(line)
            held += len(line)
        if held > size:
            cut = len(parts[-1]) - (held - size)
            parts[-1], self.rest = parts[-1][:cut], parts[-1][cut:]
        return b"".join(parts)


def _fields(archive: _Lines) -> dict[str, str]:
    """The named fields of a record's head by lower-case name; an indented line goes on with the field before."""
    fields, name = {}, ""
    while line := archive.readline().rstrip(b"\r\n"):
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _chunks(archive: _Lines, payloads: bool) -> Iterator[tuple]:
    """One tuple per payload chunk of an archive, in the order of ``ROW_TYPE``."""
    digest, size, chunk, page = hashlib.sha1(), 0, 0, None
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = _fields(archive)
        left, kind = int(fields.get("content-length", 0)), fields.get("warc-type")
        if kind == "revisit":
            length = fields.get("payload-length")
            yield (fields.get("page-id"), fields.get("warc-target-uri"), kind, fields.get("refers-to-page-id"), 0, True, None,
                   int(length) if length else None, fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                   fields.get("warc-record-id"), fields.get("warc-refers-to"))
        if kind in PAYLOAD_RECORDS:
            digest, size, chunk, page = hashlib.sha1(), 0, 0, fields
            if fields.get("content-type", "").lower().startswith("application/http"):
                while left and (line := archive.readline(left)):
                    left -= len(line)
                    if not line.strip():
                        break
        elif kind != "continuation" or page is None or fields.get("warc-segment-origin-id") != page.get("warc-record-id"):
            while left and (data := archive.read(min(left, READ_BYTES))):
                left -= len(data)
            continue
        # A payload in several segments ends with the one that states the length of all.
        ends = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        while True:
            data = archive.read(min(left, READ_BYTES))
            left = left - len(data) if data else 0
            digest.update(data)
            size += len(data)
            last = ends and not left
            yield (page.get("page-id"), page.get("warc-target-uri"), page["warc-type"], None, chunk, last, data if payloads else None,
                   size, base64.b32encode(digest.digest()).decode() if last else None, page.get("warc-record-id"), None)
            chunk += 1
            if not left:
                break


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The chunk table of the archives in ``path``, one row per payload chunk.

    ``payload_bytes`` counts up to and with the chunk; the ``last`` chunk also has the ``payload_digest``
    of all bytes read. ``payloads=False`` leaves the bytes out after digesting them. A revisit is
    one chunk without bytes, with the length and digest of the payload it refers to.

    Responses, resources and revisits of any WARC file are read, other records are passed over. Payloads stay
    as they were sent, encodings included. ``record_id`` names the record and ``refers_to_record`` the one it
    revisits; ``page_id``, ``refers_to`` and a revisit's length are null where the archive doesn't state them.
    A payload whose last segments are missing, or not in the same file, has no ``last`` chunk.
    """
    names = [x.split()[0] for x in ROW_TYPE.split(", ")]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.string(),
             pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

        rows, held = [], 0
        for row in _chunks(_Lines(batches), payloads):
            rows.append(row)
            held += len(row[6] or b"")
            if len(rows) == 10_000 or held > 8 * READ_BYTES:
                yield batch_of(rows)
                rows, held = [], 0
        if rows:
            yield batch_of(rows)

    lines = spark.read.option("pathGlobFilter", "*.gz").option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, ROW_TYPE)
