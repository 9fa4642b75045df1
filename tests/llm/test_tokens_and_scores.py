"""Token ids against the tokenizer library, and language model scores against plain Python; made-up texts."""

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from crmscope.llm import language_model
from crmscope.llm.byte_bpe import SPLIT_PATTERN, decode_tokens, encode_texts, load_ranks
from crmscope.llm.jobs import rank_file
from crmscope.llm.language_model import CLASSES, STATES, Model, forward_scores, score_texts

PIECES = ["a", "the", "Wörter", " ", " ", " ", "  ", "\n", "\n\n", "\t", "'s", "12", "!?", "\xa0", "\x1c", "<|endoftext|>", "\r\n", "日本"]


def odd_texts():
    r = random.Random(5)
    return [(i, "".join(r.choices(PIECES, k=r.randint(0, 40)))) for i in range(200)] + [
        (None, None), (7, ""), (7, ""), (8, "x" * 5000), (9, "word and " * 5000)]


@pytest.fixture(scope="module")
def ranks(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return load_ranks(spark, rank_file())


def test_round_trip_and_library_ids(documents, ranks):
    library = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = odd_texts()
    got = decode_tokens(encode_texts(documents(rows), ranks), ranks).collect()
    want = [(d, library.encode_ordinary(t or ""), (t or "").encode()) for d, t in rows]
    assert sorted([(r.doc_id, r.token_ids, bytes(r.decoded)) for r in got], key=str) == sorted(want, key=str)
    assert base64.b64encode(b" the") and library.decode(got[0].token_ids) is not None
    assert encode_texts(documents([]), ranks).count() == 0


def test_scores_equal_plain_counts(documents):
    rows = [(i, " ".join(random.Random(i).choices(["Der", "der", "hund", "the", "dog", f"n{i}"], k=i % 30))) for i in range(60)] + [
        (None, None), (3, "the dog"), (3, "the dog")]
    got = score_texts(documents(rows), F.col("doc_id") % 5 == 2).collect()
    tokens = [[*re.findall(r"\S+", (t or "").lower()), None] for _, t in rows]
    train = [d is None or d % 5 != 2 for d, _ in rows]
    counts = Counter(x for t, w in zip(train, tokens) if t for x in w)
    total, distinct = sum(counts.values()), len(counts)
    want = [(d, not t, len(w), sum(counts[x] > 0 for x in w), total,
             round(sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in w), 6)) for (d, _), t, w in zip(rows, train, tokens)]
    assert sorted([(*r[:5], round(r.base_score, 6)) for r in got], key=str) == sorted(want, key=str)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_forward_recursion_equals_sum_over_paths():
    r = np.random.RandomState(1)
    moves = r.dirichlet(np.ones(STATES), STATES)
    model = Model(r.dirichlet(np.ones(STATES)), moves, r.uniform(0.1, 3, (CLASSES, STATES)))
    classes, known = np.array([5, 9, 5, 3, 7]), np.array([True, True, False, True, True])
    got = forward_scores(model, classes, known, np.array([0, 3, 5]))
    for (begin, end), score in zip(((0, 3), (3, 5)), got):
        total = 0.0
        for path in np.ndindex(*(STATES,) * (end - begin)):
            p = model.start[path[0]]
            for k, s in enumerate(path):
                p *= (moves[path[k - 1], s] if k else 1) * (model.lift[classes[begin + k], s] if known[begin + k] else 1)
            total += p
        assert math.isclose(score, math.log10(total), rel_tol=1e-9)


def test_hidden_states_beat_the_base_on_held_out_texts(documents):
    kinds = [["der", "hund", "ist", "gross"], ["the", "dog", "is", "big"], ["le", "chien", "est", "grand"]]
    rows = [(i, " ".join(random.Random(i).choices(kinds[i % 3], k=40))) for i in range(210)]
    held = score_texts(documents(rows), F.col("doc_id") % 7 == 2).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1] + 100


def test_expected_counts_are_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(language_model, "WINDOW", 4)
    rng = np.random.default_rng(7)
    states = language_model.STATES
    model = language_model.Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.full(states, 0.3), states),
                                 rng.gamma(0.5, size=(language_model.CLASSES, states)) + 1e-3)
    sizes = [1, 13, 4, 5, 30, 8, 1]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    classes = rng.integers(0, 50, bounds[-1])
    start, pairs, emissions = np.zeros(states), np.zeros((states, states)), np.zeros((language_model.CLASSES, states))
    for low, high in zip(bounds, bounds[1:]):
        seen = model.lift[classes[low:high]]
        forward, back = [model.start * seen[0]], [np.ones(states)]
        for x in seen[1:]:
            forward.append(forward[-1] @ model.moves * x)
        for x in seen[:0:-1]:
            back.insert(0, model.moves @ (x * back[0]))
        total = forward[-1].sum()
        start += forward[0] * back[0] / total
        for t, c in enumerate(classes[low:high]):
            emissions[c] += forward[t] * back[t] / total
            if t:
                pairs += forward[t - 1][:, None] * model.moves * seen[t] * back[t] / total
    for got, want in zip(language_model._expected(model, classes, bounds), (start, pairs, emissions)):
        np.testing.assert_allclose(got, want, rtol=1e-3, atol=1e-4)
