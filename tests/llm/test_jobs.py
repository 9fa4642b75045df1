"""The audit jobs over whole tables against plain Python."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from crmscope.llm import jobs
from crmscope.sources.tables import read_table
from tests.llm.test_audits import digest, divergences, field, hits, proofs


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return read_table(spark, sf001, "documents").collect()


def test_benchmark_overlap(spark, sf001, rows):
    items = [(r.item_id, r.text) for r in read_table(spark, sf001, "benchmark").collect()]
    want = [(d, n, len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit))
            for d, n, hit, found in hits([(r.doc_id, r.text) for r in rows], items, 10)]
    got = jobs.benchmark_overlap(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted(want) and any(r.contaminated for r in got)


def test_dataset_proofs(spark, sf001, rows):
    def leaf(r, more=0):
        return digest(*map(field, (r.doc_id, r.source, r.lang, None if r.n_chars is None else r.n_chars + more, r.text)))
    trees = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.doc_id):
        trees[r.lang].append(r)
    names = sorted(trees, key=lambda x: (x is not None, x or ""))
    inner = [proofs([leaf(r) for r in trees[n]], 2) for n in names]
    root, upper = proofs([top for top, _ in inner], 2)
    want = {r.doc_id: (leaf(r), top, root, digest(path + above), zlib.crc32(str(r.doc_id).encode()) % 7 != 0 or r.n_chars is None)
            for n, (top, paths), above in zip(names, inner, upper) for r, path in zip(trees[n], paths)}
    got = jobs.dataset_proofs(spark, sf001).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == want
    assert all((r.folded_root == root) == r.verified for r in got) and not all(r.verified for r in got)


def test_source_divergence(spark, sf001, rows):
    got = jobs.source_divergence(spark, sf001).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, got)) == divergences([(r.doc_id, r.text, r.lang, r.source) for r in rows], 10, 10)
