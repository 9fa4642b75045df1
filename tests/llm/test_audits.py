"""Benchmark passages, dataset proofs and source divergence against plain Python; all texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crmscope.llm.benchmark_overlap import find_benchmark_passages, without_benchmark_passages
from crmscope.llm.dataset_manifest import dataset_manifest, fold, proof_text
from crmscope.llm.source_divergence import SCALE, source_divergence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def benchmark_rows(seed):
    r = random.Random(seed)
    words = ["Ab", "b2", "çé", "the", "日本", "x", "Q"]
    items = [(i, " ".join(r.choices(words, k=r.choice([1, 3, 4, 5, 9, 25])))) for i in range(30)]
    items += [(100, items[5][1]), (101, None), (102, "?!"), (103, items[29][1] + " tail"), (None, "alone")]
    docs = [(i, " - ".join(r.choices(words + ["other"], k=r.randint(0, 60)))) for i in range(60)]
    docs += [(200 + i, "start " + str(t) + ", end") for i, (_, t) in enumerate(items)]
    return docs + [(300, None), (301, ""), (302, "alone"), (302, "alone"), (None, items[7][1]), (303, "the Ab " * 4000)], items


def hits(docs, items, length):
    out = []
    windows = []
    for item_id, text in items:
        w = WORD.findall(lower(text))
        size = min(length, len(w))
        windows += [(tuple(w[i:i + size]), str(item_id) if item_id is not None else "null") for i in range(len(w) - size + 1) if size]
    holders = defaultdict(set)
    for window, item in windows:
        holders[window].add(item)
    for doc_id, text in docs:
        w = WORD.findall(lower(text))
        hit, found = set(), set()
        for size in {len(x) for x in holders}:
            for i in range(len(w) - size + 1):
                if own := holders.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        out.append((doc_id, len(w), sorted(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length, block_bytes", [(4, 1 << 20), (10, 200), (1, 1 << 20)])
def test_benchmark_passages_equal_brute_force(spark, documents, length, block_bytes):
    docs, items = benchmark_rows(length)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(documents(docs), table, length, block_bytes=block_bytes).collect()
    assert sorted([(r.doc.doc_id, r.n_words, [i for x in r.hits for i in range(x.start, x.end)], r.item_ids) for r in got],
                  key=str) == hits(docs, items, length)
    texts = {str(i) if i is not None else "null": WORD.findall(lower(t)) for i, t in items}
    for r in got:
        if r.longest:
            match = WORD.findall(lower(r.doc.text))[r.longest.start:r.longest.start + r.longest.words]
            assert " ".join(match) in " ".join(texts[r.longest.item_id])
            assert r.longest.words >= max(x.end - x.start for x in r.hits) or len(match) >= min(length, len(texts[r.longest.item_id]))
        assert bool(r.longest) == bool(r.hits)


def test_longest_match_goes_beyond_the_window(spark, documents):
    items = spark.createDataFrame([(1, "a b c d e f g h"), (2, "c d e")], "item_id long, text string")
    docs = documents([(1, "x b c d e f y a b c d"), (2, "nothing here")])
    found = {r.doc.doc_id: r.longest for r in find_benchmark_passages(docs, items, 3).collect()}
    assert tuple(found[1]) == (1, 5, "1") and found[2] is None
    assert [r.doc_id for r in without_benchmark_passages(docs, items, 3).collect()] == [2]


def test_benchmark_passages_of_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(documents([]), none).count() == 0
    row = find_benchmark_passages(documents([(1, "some text")]), none).first()
    assert (row.n_words, row.hits, row.item_ids, row.longest) == (2, [], [], None)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def proofs(leaves, fanout):
    """The top of a tree, and for each leaf its siblings from the leaf up."""
    level, path, at = list(leaves), [""] * len(leaves), list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
        for k, i in enumerate(at):
            path[k] += "".join(x for j, x in enumerate(runs[i // fanout]) if j != i % fanout)
            at[k] = i // fanout
        level = [digest(*run) for run in runs]
    return level[0], path


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_brute_force(documents, fanout):
    r = random.Random(4)
    rows = [(i, r.choice(["", "é" * i, None, "text"]), r.choice(["de", "en", "en", None])) for i in range(45)]
    rows += [(50, "alone", "fr"), (51, "twice", "en"), (51, "twice", "en"), (None, "no id", "en"), (52, "long " * 9000, "en")]
    fields = ["doc_id", "lang", "text"]
    trees = defaultdict(list)
    for doc_id, text, lang in rows:
        trees[lang].append((doc_id is not None, doc_id or 0, digest(field(doc_id), field(lang), field(text))))
    names = sorted(trees, key=lambda x: (x is not None, x or ""))
    lower_part = [proofs([leaf for *_, leaf in sorted(trees[n])], fanout) for n in names]
    root, upper = proofs([top for top, _ in lower_part], fanout)
    want = [(leaf, top, root, path + above, True) for n, (top, paths), above in zip(names, lower_part, upper)
            for (*_, leaf), path in zip(sorted(trees[n]), paths)]
    got = dataset_manifest(documents(rows), fields, fanout=fanout)
    hexed = [F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")]
    found = got.select(*hexed, proof_text(F.col("path")).alias("p"), (fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("ok")).collect()
    assert sorted(map(tuple, found)) == sorted(want)
    assert got.where(fold(F.unhex(F.sha2(F.lit("other"), 256)), F.col("path")) == F.col("root")).count() == 0


def test_proofs_of_one_row_and_of_none(documents):
    row = dataset_manifest(documents([(1, "a", "en")]), ["doc_id", "text"]).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert dataset_manifest(documents([]), ["doc_id", "text"]).count() == 0


def divergences(rows, min_docs, top):
    docs, count, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        words = TERM.findall(lower(text))
        groups[lang or ""].add(source or "")
        docs[lang or ""].update(set(words))
        count[lang or "", source or ""].update(words)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + SCALE * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}
        whole = share(sum((count[lang, s] for s in sources), Counter()))
        own = {s: share(count[lang, s]) for s in sources}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-apart(own[s][t], whole[t]), t.encode(), t) for t in kept if count[lang, s][t] and own[s][t] > whole[t]]
            out += [(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(sorted(pairs))]
            out += [(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(sorted(terms)[:top])]
    return sorted(out)


@pytest.mark.parametrize("limit", [1 << 20, 1000])
def test_divergence_equals_brute_force(documents, limit):
    r = random.Random(6)
    words = [f"{a}{b}" for a in "AbcÉ日" for b in ("", "x", "Y", "zz")]
    rows = [(i, "1".join(r.choices(words[i % 7:], k=r.randint(0, 30))), r.choice(["en", "de", None]), r.choice(["s1", "s2", "s3", None])) for i in range(150)]
    rows += [(200, None, "fr", "s1"), (201, "", "fr", "s2"), (202, "rare words", "it", "s1"), (203, "Bx " * 5000, "en", "s4"), rows[0], rows[0]]
    got = source_divergence(documents(rows), min_docs=5, top=4, limit=limit).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, got.collect())) == divergences(rows, 5, 4)
    assert source_divergence(documents([])).count() == 0
