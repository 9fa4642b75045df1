"""Mixing, archives, main text, vectors, quality and language on made-up rows with odd cases."""

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmscope.llm import web_archive
from crmscope.llm.main_text import extract_main_text, main_text
from crmscope.llm.nearest_vectors import nearest_vectors
from crmscope.llm.source_mixing import mix_sources
from crmscope.llm.text_language import identify_languages, url_host
from crmscope.llm.text_quality import rate_texts

ENGLISH = "the dog and the cat run to the old house by the river where {} sleeps, and then it is time for tea again with {} friends. "
GERMAN = "der Hund und die Katze laufen zu dem alten Haus an dem Fluss, wo {} schläft, und dann ist es Zeit für den Tee mit {} Freunden. "


def test_mix_comes_near_its_targets_and_repeats(documents):
    rows = [(i, "w " * (1 + i % 37), None, ["a", "b", "c", None][i % 4]) for i in range(400)] + [(900, None, None, "a"), (1, "w w", None, "b"), (1, "w w", None, "b")]
    found = mix_sources(documents(rows)).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in found)
    for source in ("a", "b", "c", None):
        mine = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 37 and mine[0].target <= 2 * mine[0].source_size
    total = sum(r.size for r in found)
    assert abs(sum({r.source: r.target for r in found}.values()) - 1.5 * total) < 1e-6 * total
    again = mix_sources(documents(rows)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert mix_sources(documents([])).count() == 0


def test_longer_documents_have_better_odds(documents):
    """Chances of one more copy grow with the square root of the size, as Pareto sampling promises."""
    sizes = (1, 4, 25)
    rows = [(i, "w " * sizes[i % 3], None, "a" if i < 9000 else "b") for i in range(12_000)]
    found = mix_sources(documents(rows), weights=(1, 1), share=1.3).where("source = 'a'").collect()
    overall = found[0].target / found[0].source_size % 1
    scale = overall * sum(sizes) / sum(s**1.5 for s in sizes)
    for size in sizes:
        mine = [r.copies - found[0].target // found[0].source_size for r in found if r.size == size]
        assert abs(sum(mine) / len(mine) - min(1, scale * size**0.5)) < 0.05, size


def test_archives_round_trip_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "CHUNK_CHARS", 1000)
    pages = [(1, "http://a/\n1", "é<p>" * 900), (2, None, "x\r\n\r\nWARC/1.1\r\n\r\n"), (3, "u", None), (4, "u", ""), (5, "u", "x\r\n\r\nWARC/1.1\r\n\r\n"),
             (None, "u", "only")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archives(table, str(tmp_path / "w"))
    chunks = web_archive.read_archives(spark, str(tmp_path / "w")).collect()
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in chunks if r["last"]}
    first = {"3": None, "4": "3", "5": "2"}
    for page_id, _, html in pages:
        data, key = (html or "").encode(), None if page_id is None else str(page_id)
        refers = first.get(key)
        assert found[key] == ("revisit" if refers else "response", refers, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if not refers:
            parts = sorted((r.chunk_no, bytes(r.payload)) for r in chunks if r.page_id == key)
            assert b"".join(x for _, x in parts) == data
    assert max(r.chunk_no for r in chunks) == 3


def test_archives_are_read_without_whole_files_in_memory(spark, tmp_path):
    pages = [(i, "u", "".join(random.Random(i).choices("abc\r\né", k=5000))) for i in range(20)]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    try:
        found = web_archive.read_archives(spark, str(tmp_path / "w")).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert {int(r.page_id): bytes(r.payload).decode() for r in found} == {i: html for i, _, html in pages}


def test_main_text_leaves_menus_and_comments(spark):
    text = "A long sentence of the article that goes on and on, with <b>bold &amp; <a href='/x'>linked</a></b> words.  "
    body = f"<h1>Title</h1><p>{text}<p>{text}\n next</p>"
    want = "\n".join(["Title", *[" ".join("A long sentence of the article that goes on and on, with bold & linked words.".split())] * 2]) + " next"
    around = "<nav><ul><li><a href='/'>Home</a></ul></nav><div class='cookie notice'>We use cookies</div>{}<div id=comments><p>Nice!</p></div><footer>Imprint"
    for shape in ("<article>{}</article>", "<div>{}</div>"):
        assert main_text("<html><head><title>T</title></head><body>" + around.format(shape.format(body)) + "</body></html>") == want
    assert main_text(None) == main_text("") == main_text("<script>var a='</p>';") == ""
    pages = spark.createDataFrame([(1, "u", None), (2, "u", "<p>x")], "page_id long, text string, html string")
    assert [(r.page.page_id, r.text) for r in extract_main_text(pages).orderBy("page.page_id").collect()] == [(1, ""), (2, "x")]


def test_main_text_keeps_labelled_articles():
    text = "A long sentence of the article that goes on and on."
    p = f"<p>{text}</p>" * 3
    want = "\n".join([text] * 3)
    extra = "<div class='sidebar'><p>Other things to read</p></div><div id=comments><article class=comment>Nice!</article></div>"
    for shape in ("<div class='content has-sidebar'>{}</div>", "<article class='post has-comments'>{}</article>", "<article class=social>{}</article>",
                  "<main id=widget>{}</main>", "<div class=widget><article>{}</article></div>", "<div class=widget>{}</div>",
                  "<article><div class=popup>{}</div></article>", "<form id=page><div>{}</div></form>", "<div data-role=footer>{}</div>"):
        assert main_text(shape.format(p) + extra) == want, shape
        assert main_text(shape.format(p + "<div class='big ad'>Buy</div>") + extra) == want, shape
    for header in ("<header class='entry-header'>", "<header class=header>", "<header>"):
        assert main_text(f"<header>Site</header><article>{header}<h1>Headline</h1></header>{p}</article>") == "Headline\n" + want


def test_main_text_leaves_long_comments():
    # made-up reader comments
    comment = "<p>" + "I read this twice and still wonder what the author had in mind. " * 5 + "</p>"
    p = "".join(f"<p>Short paragraph number {i}.</p>" for i in range(4))
    want = "\n".join(f"Short paragraph number {i}." for i in range(4))
    pages = [f"<main><h1>Headline</h1><article>{p}</article><section class='comment-list'>{comment}</section></main>",
             f"<main><article><h1>Headline</h1>{p}<div class='related-posts'>Other posts</div></article></main>"]
    assert [main_text(x) for x in pages] == ["Headline\n" + want] * 2
    assert main_text(f"<div>{p}</div><div class='comments-area'>{comment}</div>") == want
    assert main_text(f"<div class='comments-open'>{p}</div>") == want


def test_main_text_goes_on_after_open_and_self_closed_elements():
    pages = {
        "<div><p class='notice'>Note<p>First text<p>Second text</div><p>Third text": "First text\nSecond text\nThird text",
        "<article><ul><li class=ad>Buy<li>First text</ul><p>Second text</article>": "First text\nSecond text",
        "<article><dl><dt class=ad>Buy<dd>First text</dl><p>Second text</article>": "First text\nSecond text",
        "<article><div><p class=promo>Buy</div><p>Text</article>": "Text",
        "<article><p class=notice>Note<hr>Text</article>": "Text",
        "<article><p>A<svg/>B <iframe src='x' /><script src=\"y\"/>C<div class=ad /><p>D</article>": "AB C\nD",
        "<article><div><button>Send</div><p>Text <svg><g><path d='M0'/><svg></svg>x</g></svg>goes on</article>": "Text goes on",
        "<article>Text<script src=/a/>var a = 1;</script> goes on</article>": "Text goes on",
        "<head><meta charset=utf-8><p>Text": "Text",
    }
    assert {page: main_text(page) for page in pages} == pages


@pytest.mark.parametrize("block", [10, 10_000])
def test_nearest_vectors_equal_brute_force(spark, block):
    r = np.random.RandomState(4)
    base = r.normal(size=(120, 6)).round(3)
    vectors = [(i, base[i % 90 if i % 3 else 0].tolist()) for i in range(120)]
    odd = [(200, None), (201, []), (202, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (203, [float("nan")] * 6), (None, base[1].tolist()), (210, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd + vectors[:5], "vec_id long, embedding array<double>")
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, block)  # vectors of a batch make a block
    try:
        got = sorted(map(tuple, nearest_vectors(table, F.col("vec_id") % 10 == 0, k=4).collect()))
    finally:
        spark.conf.set(batch_rows, before)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    want = [(q, n + 1, i, s) for q in whole if q % 10 == 0
            for n, (s, i) in enumerate((-s, i) for s, i in sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:4])]
    assert got == sorted(want)


def test_quality_and_language_keep_clean_texts(documents):
    def text(kind, i):
        words = kind.format(f"n{i}", f"m{i}").split()
        return "\n".join(" ".join(random.Random(9 * i + k).sample(words, len(words))) for k in range(4))
    rows = [(i, text(GERMAN if i % 2 else ENGLISH, i), "de" if i % 2 else "en", f"h{i % 3}.example.de") for i in range(80)]
    rows += [(100, None, "en", None), (101, "", None, "x"), (102, "#$% &&& ** " * 60, "en", "x"), (103, text(GERMAN, 7), None, None)]
    rows += [(104, text(GERMAN, 9).upper().replace(" ", "!! "), None, None), (105, "12 + 30 = 42!", "en", None)]
    table = documents(rows)
    rated = {r.doc_id: r for r in rate_texts(table).collect()}
    assert all(rated[i].kept for i in range(80)) and not any(rated[i].kept for i in (100, 101, 102))
    named = {r.doc_id: r for r in identify_languages(table, host=F.col("source")).collect()}
    assert all(named[i].language == ("de" if i % 2 else "en") and named[i].kept for i in range(80))
    assert named[103].language == named[104].language == "de" and not any(named[i].kept for i in (100, 101, 105))
    assert rate_texts(documents([])).count() == identify_languages(documents([])).count() == 0


def test_hosts_of_addresses(spark):
    urls = {"https://www.A.example.de:80/x": "a.example.de", "//b.fr": "b.fr", "nothing": None, "": None}
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select("u", url_host(F.col("u")).alias("h")).collect()
    assert {r.u: r.h for r in rows} == urls


def test_archives_of_other_tools(spark, tmp_path):
    """A made-up archive with one gzip member a record and only standard fields."""
    def record(kind, number, body, *fields):
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", *fields, f"content-length:{len(body)}"]
        return gzip.compress("\r\n".join(["WARC/1.0", *head, "", ""]).encode() + body + b"\r\n\r\n")

    http, request = "Content-Type: application/http; msgtype=response", "Content-Type: application/http; msgtype=request"
    ok, image = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", bytes(range(256)) * 20
    (tmp_path / "a.warc.gz").write_bytes(b"".join([
        record("warcinfo", 1, b"software: x\r\nWARC/1.0\r\n"), record("request", 2, b"GET / HTTP/1.1\r\n\r\n", request),
        record("response", 3, ok + image, http, "WARC-Target-URI: http://a/", "WARC-Truncated: length\r\n  and more"),
        record("metadata", 4, b"no line break"), record("response", 5, b"HTTP/1.1 204 None", http),
        record("resource", 6, b"a\r\n\r\nb", "Content-Type: text/plain"), record("revisit", 7, ok, http, "WARC-Refers-To: <urn:uuid:3>"),
        record("response", 8, ok + b"one ", http, "WARC-Segment-Number: 1"),
        record("continuation", 9, b"two", "WARC-Segment-Number: 2", "WARC-Segment-Origin-ID: <urn:uuid:8>", "WARC-Segment-Total-Length: 36"),
        record("continuation", 10, b"lost", "WARC-Segment-Number: 2", "WARC-Segment-Origin-ID: <urn:uuid:0>")]))
    rows = web_archive.read_archives(spark, str(tmp_path)).orderBy("record_id", "chunk_no").collect()
    payloads = {}
    for r in rows:
        payloads[int(r.record_id[10:-1])] = payloads.get(int(r.record_id[10:-1]), b"") + bytes(r.payload or b"")
    assert payloads == {3: image, 5: b"", 6: b"a\r\n\r\nb", 7: b"", 8: b"one two"}
    ends = {int(r.record_id[10:-1]): r for r in rows if r["last"]}
    assert [ends[n].record_type for n in sorted(ends)] == ["response", "response", "resource", "revisit", "response"]
    assert ends[3].payload_digest == base64.b32encode(hashlib.sha1(image).digest()).decode() and ends[3].url == "http://a/"
    assert ends[7].refers_to_record == "<urn:uuid:3>" and ends[7].payload_bytes is None
