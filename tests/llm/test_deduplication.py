"""Passage removal and near duplicates against brute force, on made-up texts."""

import random
import re
from collections import Counter

from crmscope.operators.components import connected_components
from crmscope.llm.near_duplicates import band_size, link_near_duplicates
from crmscope.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed):
    r = random.Random(seed)
    words = [f"w{i}é" for i in range(60)]
    shared = [r.choice(words) for _ in range(30)]
    rows = [(i, " ".join(r.choice(words) for _ in range(r.randint(0, 80)))) for i in range(40)]
    rows += [(100 + i, " ".join(r.choices(words, k=i) + shared[i % 5:] + r.choices(words, k=5))) for i in range(20)]
    near = r.choices(words, k=60)
    rows += [(200 + i, " ".join(near[:i * 3] + ["New"] + near[i * 3 + 1:])) for i in range(12)]
    return rows + [(300, "a " * 50), (301, None), (302, ""), (303, " \n\t"), (304, "one"), (305, "one"), (None, rows[3][1]),
                   (5, rows[6][1]), rows[7], rows[7], (306, "Long " * 3000)]


def removed(rows, length):
    words = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def test_repeated_passages_equal_brute_force(documents):
    rows = texts(1)
    for length in (2, 13, 20):
        got = remove_repeated_passages(documents(rows), length=length).select("doc.doc_id", "n_words", "n_removed", "kept_text").collect()
        assert sorted(map(tuple, got), key=str) == removed(rows, length)


def groups(rows, size, percent):
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low.setdefault(find(i), []).append(doc_id)
    low = {k: min((x for x in v if x is not None), default=None) for k, v in low.items()}
    return sorted([(d, len(sets[i]), low[find(i)], d == low[find(i)]) for i, (d, _) in enumerate(rows)], key=str)


def test_near_duplicates_equal_brute_force(documents):
    rows = texts(2)
    for size, similarity in ((3, "0.85"), (5, "0.8")):
        got = link_near_duplicates(documents(rows), shingle_words=size, similarity=similarity).select(
            "doc_id", "n_shingles", "component_id", "kept").collect()
        assert sorted(map(tuple, got), key=str) == groups(rows, size, int(float(similarity) * 100))


def test_empty_tables(documents):
    assert remove_repeated_passages(documents([])).count() == 0
    assert link_near_duplicates(documents([])).count() == 0


def test_bands_miss_few_links():
    for similarity in (0.8, 0.85, 0.95):
        size = band_size(similarity)
        assert (1 - similarity**size) ** (100 // size) <= 1e-5


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
